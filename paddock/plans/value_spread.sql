-- Spread of season wins per race.
SELECT race_id, max(wins) AS max_wins, min(wins) AS min_wins, max(wins) - min(wins) AS wins_spread FROM driver_standings GROUP BY race_id

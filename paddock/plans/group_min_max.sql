-- Maximum and minimum season wins per race.
SELECT race_id, max(wins) AS max_wins, min(wins) AS min_wins FROM driver_standings GROUP BY race_id

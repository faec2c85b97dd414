-- Days since the previous round of the same championship season.
SELECT race_id, series, year, race_date,
  CAST(race_date - lag(race_date) OVER (PARTITION BY series, year ORDER BY race_date, race_id) AS INTEGER) AS days_since_previous
FROM races WHERE round IS NOT NULL

-- Mean pit stop seconds per car over every row, plain numbers only.
WITH t AS (
  SELECT driver_id, race_id, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM pit_stops
), v AS (
  SELECT driver_id, race_id,
    CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(d AS DECIMAL(28,9)) END AS s
  FROM t
)
SELECT driver_id, race_id, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration
FROM v GROUP BY driver_id, race_id

-- Every stored result paired with every race mean of the same driver.
WITH t AS (
  SELECT driver_id, race_id, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d FROM pit_stops
), v AS (
  SELECT driver_id, race_id,
    CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(d AS DECIMAL(28,9)) END AS s
  FROM t
), a AS (
  SELECT driver_id, race_id, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration FROM v GROUP BY 1, 2
)
SELECT r.driver_id, r.position_order, a.race_id, a.avg_duration
FROM results r JOIN a ON a.driver_id = r.driver_id
ORDER BY CAST(r.position_order AS VARCHAR)

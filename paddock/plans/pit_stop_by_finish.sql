-- Current results next to their car's mean pit stop, in race and finishing order.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), t AS (
  SELECT driver_id, race_id, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM pit_stops)
), v AS (
  SELECT driver_id, race_id,
    CASE WHEN regexp_full_match(d, '[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(d AS DECIMAL(9,3))
         WHEN regexp_full_match(d, '[0-9]+:[0-9]{2}(\.[0-9]{1,3})?')
           THEN CAST(CAST(split_part(d, ':', 1) AS DECIMAL(18,0)) * 60 + CAST(split_part(d, ':', 2) AS DECIMAL(9,3)) AS DECIMAL(9,3))
    END AS s
  FROM t
), a AS (
  SELECT driver_id, race_id, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration FROM v GROUP BY 1, 2
)
SELECT c.result_id, c.driver_id, c.position_order, c.race_id, a.avg_duration
FROM cur c JOIN a ON a.race_id = c.race_id AND a.driver_id = c.driver_id
ORDER BY c.race_id, c.position_order, c.driver_id, c.result_id

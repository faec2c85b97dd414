-- Slowest and fastest car means per race, every tied pair.
WITH t AS (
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
), b AS (SELECT race_id, max(avg_duration) AS hi, min(avg_duration) AS lo FROM a WHERE avg_duration IS NOT NULL GROUP BY race_id)
SELECT b.race_id, h.avg_duration AS slowest_avg_duration, h.driver_id AS slowest_driver_id,
  l.avg_duration AS fastest_avg_duration, l.driver_id AS fastest_driver_id
FROM b JOIN a h ON h.race_id = b.race_id AND h.avg_duration = b.hi JOIN a l ON l.race_id = b.race_id AND l.avg_duration = b.lo

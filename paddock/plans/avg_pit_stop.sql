-- Mean pit stop seconds per car: distinct rows, 'S.fff' or 'M:SS.fff' text.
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
)
SELECT driver_id, race_id, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration
FROM v GROUP BY driver_id, race_id

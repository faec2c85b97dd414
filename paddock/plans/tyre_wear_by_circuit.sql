-- Least-squares slope of lap time on tyre age, with an intercept for each stint.
WITH laps AS (
  SELECT *, regexp_replace(lap_time, '^\s+|\s+$', '', 'g') AS t FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at) = 1
), timed AS (
  SELECT race_id, driver_id, lap, coalesce(milliseconds, CASE WHEN regexp_full_match(t, '[0-9]+:[0-9]{2}\.[0-9]{3}') THEN
    CAST(split_part(t, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(t, ':', 2), '.', '') AS BIGINT) END) AS lap_ms
  FROM laps
), pits AS (SELECT DISTINCT race_id, driver_id, lap AS pit FROM pit_stops),
clean AS (
  SELECT circuit_id, t.race_id, t.driver_id, t.lap, t.lap_ms, coalesce(p.pit, 0) AS pit
  FROM timed t ASOF LEFT JOIN pits p ON t.race_id = p.race_id AND t.driver_id = p.driver_id AND t.lap > p.pit
  JOIN races r ON r.race_id = t.race_id
  WHERE lap_ms IS NOT NULL AND lap <> 1 AND NOT EXISTS (FROM pits q WHERE q.race_id = t.race_id AND q.driver_id = t.driver_id AND q.pit = t.lap)
), centred AS (
  SELECT *, lap - avg(lap) OVER s AS x, lap_ms - avg(lap_ms) OVER s AS y FROM clean WINDOW s AS (PARTITION BY race_id, driver_id, pit)
)
SELECT circuit_id, count(*) AS clean_laps, count(DISTINCT (race_id, driver_id, pit)) AS stints,
  CASE WHEN sum(x * x) > 0 THEN sum(x * y) / sum(x * x) END AS ms_per_lap
FROM centred GROUP BY circuit_id

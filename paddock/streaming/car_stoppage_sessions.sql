-- Running sessions per car split by gaps of more than five minutes.
WITH o AS (
  SELECT *, coalesce(milliseconds, CASE WHEN regexp_full_match(regexp_replace(lap_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(lap_time), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(lap_time), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(lap_time), '.', 2) AS BIGINT) AS INTEGER) END) AS lap_ms
  FROM lap_times WHERE epoch_us(received_at) - epoch_us(recorded_at) <= 600000000
), laps AS (
  SELECT race_id, driver_id, lap, position, lap_ms, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY received_at, recorded_at, position NULLS FIRST, lap_ms NULLS FIRST) AS rn FROM o
  ) WHERE rn = 1
), g AS (
  SELECT *, CASE WHEN epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER (PARTITION BY race_id, driver_id ORDER BY recorded_at)) <= 300000000 THEN 0 ELSE 1 END AS new_session
  FROM laps
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY race_id, driver_id ORDER BY recorded_at ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT race_id, driver_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end, count(*) AS laps
FROM s GROUP BY race_id, driver_id, sid

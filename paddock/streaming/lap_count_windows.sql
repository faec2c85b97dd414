-- Laps per race in ten-minute windows of recorded time.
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
)
SELECT race_id, time_bucket(INTERVAL 10 MINUTES, recorded_at) AS window_start,
  time_bucket(INTERVAL 10 MINUTES, recorded_at) + INTERVAL 10 MINUTES AS window_end, count(*) AS laps
FROM laps GROUP BY 1, 2, 3

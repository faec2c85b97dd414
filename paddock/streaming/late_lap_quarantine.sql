-- Messages that arrived more than ten minutes after the lap, repeats included.
SELECT race_id, driver_id, lap, recorded_at, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(recorded_at)) / 1000) AS BIGINT) AS delay_ms
FROM lap_times WHERE epoch_us(received_at) - epoch_us(recorded_at) > 600000000

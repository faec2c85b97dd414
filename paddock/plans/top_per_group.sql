-- The top standing of each race by wins, then driver.
SELECT standing_id, race_id, driver_id, points, position, position_text, wins FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY wins DESC NULLS LAST, driver_id) AS rn FROM driver_standings
) WHERE rn = 1

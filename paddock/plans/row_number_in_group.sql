-- Standings numbered within each race by wins, then driver.
SELECT *, CAST(row_number() OVER (PARTITION BY race_id ORDER BY wins DESC NULLS LAST, driver_id) AS INTEGER) AS row_number FROM driver_standings

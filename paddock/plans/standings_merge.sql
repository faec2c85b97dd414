-- One row per standing id of a known driver.
SELECT DISTINCT * FROM driver_standings WHERE driver_id IN (SELECT driver_id FROM drivers)

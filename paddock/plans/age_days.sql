-- Age in days at 2022-01-07.
SELECT driver_id, dob, CAST(DATE '2022-01-07' - dob AS INTEGER) AS age_days FROM drivers

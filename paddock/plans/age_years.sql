-- Age in years at 2022-01-07 on three bases.
SELECT driver_id, dob, CAST(trunc((DATE '2022-01-07' - dob) / 365) AS INTEGER) AS age_365,
  CAST(trunc((DATE '2022-01-07' - dob) / 365.25) AS INTEGER) AS age_365_25,
  CAST(2022 - year(dob) - CASE WHEN 107 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END AS INTEGER) AS age_calendar
FROM drivers

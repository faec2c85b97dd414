-- Largest and smallest age in days at 2022-01-07 per race, matched to every driver of that age.
WITH k AS (
  SELECT driver_id, forename, surname, DATE '2022-01-07' - dob AS days FROM drivers WHERE dob IS NOT NULL
), x AS (
  SELECT r.race_id, max(k.days) AS mx, min(k.days) AS mn FROM results r JOIN k ON k.driver_id = r.driver_id GROUP BY r.race_id
)
SELECT x.race_id,
  CAST(trunc(o.days / 365) AS INTEGER) AS oldest_age, o.driver_id AS oldest_driver_id, o.forename AS oldest_forename, o.surname AS oldest_surname,
  CAST(trunc(y.days / 365) AS INTEGER) AS youngest_age, y.driver_id AS youngest_driver_id, y.forename AS youngest_forename, y.surname AS youngest_surname
FROM x JOIN k o ON o.days = x.mx JOIN k y ON y.days = x.mn

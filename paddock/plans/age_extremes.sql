-- Oldest and youngest entrant per race, completed years on race day.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), e AS (
  SELECT DISTINCT c.race_id, d.driver_id, d.dob, d.forename, d.surname
  FROM cur c JOIN drivers d ON d.driver_id = c.driver_id WHERE d.dob IS NOT NULL
), o AS (
  SELECT race_id, arg_min(struct_pack(driver_id := driver_id, dob := dob, forename := forename, surname := surname),
                          struct_pack(a := dob, b := driver_id)) AS old,
                  arg_min(struct_pack(driver_id := driver_id, dob := dob, forename := forename, surname := surname),
                          struct_pack(a := -epoch_ms(dob), b := driver_id)) AS young
  FROM e GROUP BY race_id
)
SELECT o.race_id,
  CAST(year(r.race_date) - year(o.old.dob) - CASE WHEN month(r.race_date) * 100 + day(r.race_date) < month(o.old.dob) * 100 + day(o.old.dob) THEN 1 ELSE 0 END AS INTEGER) AS oldest_age,
  o.old.driver_id AS oldest_driver_id, o.old.forename AS oldest_forename, o.old.surname AS oldest_surname,
  CAST(year(r.race_date) - year(o.young.dob) - CASE WHEN month(r.race_date) * 100 + day(r.race_date) < month(o.young.dob) * 100 + day(o.young.dob) THEN 1 ELSE 0 END AS INTEGER) AS youngest_age,
  o.young.driver_id AS youngest_driver_id, o.young.forename AS youngest_forename, o.young.surname AS youngest_surname
FROM o JOIN races r ON r.race_id = o.race_id

-- Earliest entrant birth date per race matched to every driver born that day.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), e AS (
  SELECT DISTINCT c.race_id, d.driver_id, d.dob FROM cur c JOIN drivers d ON d.driver_id = c.driver_id WHERE d.dob IS NOT NULL
), m AS (SELECT race_id, min(dob) AS earliest_dob FROM e GROUP BY race_id)
SELECT m.race_id, m.earliest_dob, d.driver_id, d.forename, d.surname FROM m JOIN drivers d ON d.dob = m.earliest_dob

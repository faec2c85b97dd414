-- Most and fewest wins per race with wins compared as text; a null is fewest.
WITH n AS (
  SELECT s.race_id, s.driver_id, d.forename, d.surname, s.wins, CAST(s.wins AS VARCHAR) AS t
  FROM driver_standings s JOIN drivers d ON d.driver_id = s.driver_id
), hi AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY t DESC NULLS LAST, driver_id) AS rn FROM n) WHERE rn = 1
), lo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY t ASC NULLS FIRST, driver_id) AS rn FROM n) WHERE rn = 1
)
SELECT hi.race_id, hi.driver_id AS most_driver_id, hi.forename AS most_forename, hi.surname AS most_surname, hi.wins AS most_wins,
       lo.driver_id AS fewest_driver_id, lo.forename AS fewest_forename, lo.surname AS fewest_surname, lo.wins AS fewest_wins
FROM hi JOIN lo ON lo.race_id = hi.race_id

-- Standings with driver details.
SELECT s.driver_id, s.standing_id, s.race_id, s.points, s.position, s.position_text, s.wins,
  d.driver_ref, d.number, d.code, d.forename, d.surname, d.dob, d.nationality
FROM driver_standings s JOIN drivers d ON d.driver_id = s.driver_id

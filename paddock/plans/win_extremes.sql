-- Most and fewest season wins per race among known drivers, ties to the lowest id.
WITH n AS (
  SELECT s.race_id, s.driver_id, d.forename, d.surname, s.wins
  FROM driver_standings s JOIN drivers d ON d.driver_id = s.driver_id WHERE s.wins IS NOT NULL
), m AS (
  SELECT race_id,
    arg_min(struct_pack(i := driver_id, f := forename, s := surname, w := wins), struct_pack(a := -wins, b := driver_id)) AS hi,
    arg_min(struct_pack(i := driver_id, f := forename, s := surname, w := wins), struct_pack(a := wins, b := driver_id)) AS lo
  FROM n GROUP BY race_id
)
SELECT race_id, hi.i AS most_driver_id, hi.f AS most_forename, hi.s AS most_surname, hi.w AS most_wins,
       lo.i AS fewest_driver_id, lo.f AS fewest_forename, lo.s AS fewest_surname, lo.w AS fewest_wins
FROM m

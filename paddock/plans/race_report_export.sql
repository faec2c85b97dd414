-- Row counts of the six report results.
SELECT 'avg_pit_stop' AS output, (SELECT count(*) FROM (
WITH t AS (
  SELECT driver_id, race_id, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM pit_stops)
), v AS (
  SELECT driver_id, race_id,
    CASE WHEN regexp_full_match(d, '[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(d AS DECIMAL(9,3))
         WHEN regexp_full_match(d, '[0-9]+:[0-9]{2}(\.[0-9]{1,3})?')
           THEN CAST(CAST(split_part(d, ':', 1) AS DECIMAL(18,0)) * 60 + CAST(split_part(d, ':', 2) AS DECIMAL(9,3)) AS DECIMAL(9,3))
    END AS s
  FROM t
)
SELECT driver_id, race_id, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration
FROM v GROUP BY driver_id, race_id
)) AS rows
UNION ALL
SELECT 'pit_stop_by_finish' AS output, (SELECT count(*) FROM (
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), t AS (
  SELECT driver_id, race_id, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM pit_stops)
), v AS (
  SELECT driver_id, race_id,
    CASE WHEN regexp_full_match(d, '[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(d AS DECIMAL(9,3))
         WHEN regexp_full_match(d, '[0-9]+:[0-9]{2}(\.[0-9]{1,3})?')
           THEN CAST(CAST(split_part(d, ':', 1) AS DECIMAL(18,0)) * 60 + CAST(split_part(d, ':', 2) AS DECIMAL(9,3)) AS DECIMAL(9,3))
    END AS s
  FROM t
), a AS (
  SELECT driver_id, race_id, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration FROM v GROUP BY 1, 2
)
SELECT c.result_id, c.driver_id, c.position_order, c.race_id, a.avg_duration
FROM cur c JOIN a ON a.race_id = c.race_id AND a.driver_id = c.driver_id
ORDER BY c.race_id, c.position_order, c.driver_id, c.result_id
)) AS rows
UNION ALL
SELECT 'with_driver_codes' AS output, (SELECT count(*) FROM (
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), t AS (
  SELECT driver_id, race_id, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM pit_stops)
), v AS (
  SELECT driver_id, race_id,
    CASE WHEN regexp_full_match(d, '[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(d AS DECIMAL(9,3))
         WHEN regexp_full_match(d, '[0-9]+:[0-9]{2}(\.[0-9]{1,3})?')
           THEN CAST(CAST(split_part(d, ':', 1) AS DECIMAL(18,0)) * 60 + CAST(split_part(d, ':', 2) AS DECIMAL(9,3)) AS DECIMAL(9,3))
    END AS s
  FROM t
), a AS (
  SELECT driver_id, race_id, CAST(sum(s) AS DOUBLE) / count(s) AS avg_duration FROM v GROUP BY 1, 2
)
SELECT c.result_id, c.driver_id, d.code, c.position_order, c.race_id, a.avg_duration
FROM cur c JOIN a ON a.race_id = c.race_id AND a.driver_id = c.driver_id
JOIN drivers d ON d.driver_id = c.driver_id
)) AS rows
UNION ALL
SELECT 'age_extremes' AS output, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'win_extremes' AS output, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'age_range_by_race' AS output, (SELECT count(*) FROM (
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
), e AS (
  SELECT DISTINCT c.race_id, d.driver_id, d.dob FROM cur c JOIN drivers d ON d.driver_id = c.driver_id WHERE d.dob IS NOT NULL
), a AS (
  SELECT e.race_id, r.year, r.name,
    CAST(year(r.race_date) - year(e.dob) - CASE WHEN month(r.race_date) * 100 + day(r.race_date) < month(e.dob) * 100 + day(e.dob) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM e JOIN races r ON r.race_id = e.race_id
)
SELECT race_id, year, name, max(age) AS max_age, min(age) AS min_age, max(age) - min(age) AS age_range
FROM a GROUP BY race_id, year, name
)) AS rows

-- Career totals per person; drivers with the same birth date and folded names are one person.
WITH folded AS (
  SELECT driver_id, dob,
    replace(replace(strip_accents(lower(trim(regexp_replace(forename, '\s+', ' ', 'g')))), 'ø', 'o'), 'ł', 'l') AS f,
    replace(replace(strip_accents(lower(trim(regexp_replace(surname, '\s+', ' ', 'g')))), 'ø', 'o'), 'ł', 'l') AS s
  FROM drivers
), persons AS (
  SELECT driver_id,
    CASE WHEN dob IS NULL OR f IS NULL OR s IS NULL THEN driver_id ELSE min(driver_id) OVER (PARTITION BY dob, f, s) END AS person_id
  FROM folded
), ids AS (
  SELECT person_id, list(DISTINCT driver_id ORDER BY driver_id) AS driver_ids FROM persons GROUP BY person_id
), cur AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), starts AS (
  SELECT person_id, race_id, min(position) AS position, sum(points) AS points FROM cur JOIN persons USING (driver_id) GROUP BY ALL
)
SELECT person_id, driver_ids, count(*) AS starts, count(*) FILTER (position = 1) AS wins,
  count(*) FILTER (position BETWEEN 1 AND 3) AS podiums, sum(points) AS points
FROM starts JOIN ids USING (person_id) GROUP BY person_id, driver_ids

-- Pairs of drivers with the same birth date and folded forename and surname.
WITH k AS (
  SELECT driver_id, dob,
    strip_accents(replace(replace(lower(regexp_replace(regexp_replace(forename, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'ø', 'o'), 'ł', 'l')) AS forename_key,
    strip_accents(replace(replace(lower(regexp_replace(regexp_replace(surname, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'ø', 'o'), 'ł', 'l')) AS surname_key
  FROM drivers WHERE dob IS NOT NULL
)
SELECT a.driver_id AS driver_id_a, b.driver_id AS driver_id_b, a.dob, a.forename_key, a.surname_key
FROM k a JOIN k b ON a.dob = b.dob AND a.forename_key = b.forename_key AND a.surname_key = b.surname_key AND a.driver_id < b.driver_id

-- Stored code, trimmed, or the surname's first three letters upper-cased.
SELECT driver_id, code,
  CASE WHEN code IS NULL OR regexp_replace(code, '^\s+|\s+$', '', 'g') IN ('', '\N')
       THEN upper(substring(regexp_replace(surname, '[^\p{L}]', '', 'g'), 1, 3))
       ELSE regexp_replace(code, '^\s+|\s+$', '', 'g') END AS code_filled
FROM drivers

-- Gap to the race's pole time for every timed qualifier.
WITH t AS (SELECT qualify_id, race_id, driver_id, CASE WHEN regexp_full_match(regexp_replace(q1, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(q1), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(q1), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(q1), '.', 2) AS BIGINT) AS INTEGER) END AS q1_ms, CASE WHEN regexp_full_match(regexp_replace(q2, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(q2), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(q2), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(q2), '.', 2) AS BIGINT) AS INTEGER) END AS q2_ms, CASE WHEN regexp_full_match(regexp_replace(q3, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9]{2}\.[0-9]{3}')
      THEN CAST(CAST(split_part(trim(q3), ':', 1) AS BIGINT) * 60000
              + CAST(split_part(split_part(trim(q3), ':', 2), '.', 1) AS BIGINT) * 1000
              + CAST(split_part(trim(q3), '.', 2) AS BIGINT) AS INTEGER) END AS q3_ms FROM qualifying),
b AS (SELECT qualify_id, race_id, driver_id, CAST(least(q1_ms, q2_ms, q3_ms) AS INTEGER) AS best_ms FROM t),
p AS (SELECT *, min(best_ms) OVER (PARTITION BY race_id) AS pole FROM b WHERE best_ms IS NOT NULL)
SELECT qualify_id, race_id, driver_id, best_ms, CAST(best_ms - pole AS INTEGER) AS gap_ms, 100.0 * (best_ms - pole) / pole AS gap_pct FROM p

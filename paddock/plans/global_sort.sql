-- Current results in finishing order, race, result.
WITH cur AS (
  SELECT DISTINCT * FROM results r
  WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)
)
SELECT result_id, race_id, driver_id, position_order FROM cur ORDER BY position_order, race_id, result_id

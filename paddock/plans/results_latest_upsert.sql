-- One current row per result: the latest published version.
SELECT DISTINCT * FROM results r
WHERE published_at = (SELECT max(published_at) FROM results x WHERE x.result_id = r.result_id)

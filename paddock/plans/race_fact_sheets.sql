-- Each race with its circuit and classification.
WITH cur AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
), stops AS (SELECT race_id, driver_id, count(DISTINCT stop) AS stops FROM pit_stops GROUP BY race_id, driver_id),
sheets AS (
  SELECT cur.race_id, list({
    'result_id': result_id, 'driver_id': cur.driver_id, 'driver': forename || ' ' || surname, 'team': c.name, 'grid': grid, 'position': position,
    'laps': laps, 'points': points, 'finish_time': finish_time, 'status': status, 'stops': coalesce(stops, 0)} ORDER BY position_order, result_id) AS entries
  FROM cur LEFT JOIN drivers d USING (driver_id) LEFT JOIN constructors c USING (constructor_id) LEFT JOIN result_status USING (status_id)
    LEFT JOIN stops s ON s.race_id = cur.race_id AND s.driver_id = cur.driver_id GROUP BY cur.race_id
)
SELECT r.race_id, r.year, r.name, r.race_date, ci.name AS circuit, coalesce(entries, []) AS entries
FROM races r LEFT JOIN circuits ci USING (circuit_id) LEFT JOIN sheets USING (race_id)

-- Rows and distinct rows of each table.
SELECT 'drivers' AS table_name, (SELECT count(*) FROM drivers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows, (SELECT count(*) FROM drivers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS repeated_rows
UNION ALL
SELECT 'races' AS table_name, (SELECT count(*) FROM races) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS distinct_rows, (SELECT count(*) FROM races) - (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS repeated_rows
UNION ALL
SELECT 'results' AS table_name, (SELECT count(*) FROM results) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS distinct_rows, (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS repeated_rows
UNION ALL
SELECT 'pit_stops' AS table_name, (SELECT count(*) FROM pit_stops) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS distinct_rows, (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS repeated_rows
UNION ALL
SELECT 'lap_times' AS table_name, (SELECT count(*) FROM lap_times) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS distinct_rows, (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS repeated_rows
UNION ALL
SELECT 'driver_standings' AS table_name, (SELECT count(*) FROM driver_standings) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_standings)) AS distinct_rows, (SELECT count(*) FROM driver_standings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_standings)) AS repeated_rows
UNION ALL
SELECT 'qualifying' AS table_name, (SELECT count(*) FROM qualifying) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS distinct_rows, (SELECT count(*) FROM qualifying) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS repeated_rows
UNION ALL
SELECT 'circuits' AS table_name, (SELECT count(*) FROM circuits) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS distinct_rows, (SELECT count(*) FROM circuits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS repeated_rows
UNION ALL
SELECT 'constructors' AS table_name, (SELECT count(*) FROM constructors) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)) AS distinct_rows, (SELECT count(*) FROM constructors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)) AS repeated_rows
UNION ALL
SELECT 'result_status' AS table_name, (SELECT count(*) FROM result_status) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM result_status)) AS distinct_rows, (SELECT count(*) FROM result_status) - (SELECT count(*) FROM (SELECT DISTINCT * FROM result_status)) AS repeated_rows

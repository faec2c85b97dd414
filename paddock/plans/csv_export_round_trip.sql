-- The drivers table, as read back from its CSV export.
SELECT * FROM drivers

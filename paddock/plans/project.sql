-- Finishing order and driver of every results row.
SELECT position_order, driver_id FROM results

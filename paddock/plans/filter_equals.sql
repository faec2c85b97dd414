-- Results rows of race winners.
SELECT * FROM results WHERE position_order = 1

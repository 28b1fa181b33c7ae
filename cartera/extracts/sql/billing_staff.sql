SELECT * FROM doctor WHERE position_id NOT IN (100, 500, 600)

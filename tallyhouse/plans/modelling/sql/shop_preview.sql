-- The first five shop days.
FROM shop_days ORDER BY row_id LIMIT 5

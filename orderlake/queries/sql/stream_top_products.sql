SELECT * FROM product_totals ORDER BY revenue DESC, product_id NULLS FIRST LIMIT 10

SELECT * FROM product_totals

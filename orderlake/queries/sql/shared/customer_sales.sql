SELECT * FROM sales WHERE order_date IS NOT NULL AND customer_id <> ''

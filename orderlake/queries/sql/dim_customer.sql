SELECT customer_id, first_order_date, last_order_date, order_count, lifetime_value
FROM customer_values

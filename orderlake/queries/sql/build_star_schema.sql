SELECT order_id, customer_id, product_id, order_date, region, order_status, quantity, order_total,
    first_order_date, last_order_date, order_count, lifetime_value,
    product_name, category, list_price
FROM merged
LEFT JOIN customer_values USING (customer_id)
LEFT JOIN product_catalog USING (product_id)

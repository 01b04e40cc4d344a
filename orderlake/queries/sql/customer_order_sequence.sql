SELECT customer_id, row_number() OVER history AS order_no, order_id, order_date,
    (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
    sum(order_total) OVER history::DECIMAL(28, 2) AS value_to_date
FROM customer_sales
WINDOW history AS (
    PARTITION BY customer_id ORDER BY order_date, created_at NULLS FIRST, order_id NULLS FIRST
)

WITH measures AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count, sum(order_total)::DECIMAL(28, 2) AS lifetime_value
    FROM customer_sales
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ())::INTEGER
        AS value_score
FROM measures

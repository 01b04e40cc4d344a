WITH sizes AS (
    SELECT order_date, count(DISTINCT order_id) AS size
    FROM staged_streaming
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY order_date, customer_id
)
SELECT order_date, count(*) AS serving_keys, count(*) FILTER (size > 1) AS colliding_keys,
    sum(size - 1)::BIGINT AS hidden_orders, max(size) AS largest_key
FROM sizes
GROUP BY ALL

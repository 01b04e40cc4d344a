WITH places AS (
    SELECT region, order_month, product_id, sum(quantity)::BIGINT AS units,
        sum(order_total)::DECIMAL(28, 2) AS revenue,
        row_number() OVER (PARTITION BY region, order_month ORDER BY revenue DESC, product_id)
            ::INTEGER AS position
    FROM sales
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY region, order_month, product_id
)
SELECT now.region, now.order_month, now.position, now.product_id, product_name, now.units,
    now.revenue, was.position AS previous_position
FROM places AS now
LEFT JOIN product_catalog USING (product_id)
LEFT JOIN places AS was
    ON was.region IS NOT DISTINCT FROM now.region AND was.product_id = now.product_id
    AND was.order_month = now.order_month - INTERVAL 1 MONTH
WHERE now.position <= 10

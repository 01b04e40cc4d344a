WITH beginnings AS (
    SELECT order_id, date_trunc('month', min(order_date))::DATE AS first_month
    FROM staged
    WHERE order_id <> ''
    GROUP BY order_id
)
SELECT first_month, order_month AS reported_month, count(*) AS order_count,
    sum(quantity)::BIGINT AS units, sum(order_total)::DECIMAL(28, 2) AS revenue
FROM sales JOIN beginnings USING (order_id)
GROUP BY ALL

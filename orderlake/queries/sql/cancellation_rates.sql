SELECT order_month, region, category, count(*) AS orders,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled, cancelled / count(*) AS cancel_rate,
    sum(if(order_status = 'CANCELLED', order_total, 0))::DECIMAL(28, 2) AS lost_revenue
FROM merged LEFT JOIN product_catalog USING (product_id)
WHERE order_status IS NOT NULL
GROUP BY order_month, region, category

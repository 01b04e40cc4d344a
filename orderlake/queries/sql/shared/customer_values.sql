SELECT customer_id, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(order_total)::DECIMAL(28, 2) AS lifetime_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales
GROUP BY ALL

SELECT order_date, sum(order_count)::BIGINT AS order_count, sum(units)::BIGINT AS units,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM regional_days
GROUP BY ALL

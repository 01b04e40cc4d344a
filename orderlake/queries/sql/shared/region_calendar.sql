SELECT days.region, days.order_date, coalesce(sold.revenue, 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT region,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS order_date
    FROM regional_days
    GROUP BY region
) AS days
LEFT JOIN regional_days AS sold
    ON sold.region IS NOT DISTINCT FROM days.region AND sold.order_date = days.order_date

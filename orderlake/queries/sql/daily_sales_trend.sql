WITH totals AS (
    SELECT *,
        sum(revenue) OVER (PARTITION BY region ORDER BY order_date ROWS 6 PRECEDING)::DECIMAL(28, 2)
            AS revenue_7d,
        sum(revenue) OVER (PARTITION BY region, last_day(order_date) ORDER BY order_date)
            ::DECIMAL(28, 2) AS month_to_date
    FROM region_calendar
)
SELECT now.*,
    if(was.revenue_7d > 0, (now.revenue_7d - was.revenue_7d)::DOUBLE / was.revenue_7d, NULL)
        AS week_growth
FROM totals AS now
LEFT JOIN totals AS was
    ON was.region IS NOT DISTINCT FROM now.region AND was.order_date = now.order_date - 7

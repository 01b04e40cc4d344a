WITH cohorts AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM customer_sales
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY ALL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers, sum(order_total)::DECIMAL(28, 2) AS revenue
    FROM cohorts
    GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers, cohort_size,
    active_customers / cohort_size AS retention, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE / cohort_size
        AS value_per_customer
FROM activity JOIN sizes USING (cohort_month)

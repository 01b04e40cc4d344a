WITH money (table_name, amounts) AS (VALUES
    ('orders_enriched', (SELECT list(order_total) FROM merged)),
    ('fact_orders', (SELECT list(order_total) FROM merged)),
    ('daily_sales_by_region', (SELECT list(revenue) FROM regional_days)),
    ('top_products_by_revenue', (SELECT max(revenue, 10) FROM product_totals)),
    ('customer_lifetime_value', (SELECT list(lifetime_value) FROM customer_values)),
    ('dim_customer', (SELECT list(lifetime_value) FROM customer_values)),
    ('dim_product', (SELECT list(NULL::DECIMAL(28, 2)) FROM product_catalog)),
    ('agg_daily_sales', (
        SELECT list(revenue)
        FROM (SELECT sum(order_total) AS revenue FROM sales GROUP BY order_date)
    ))
)
SELECT table_name, coalesce(len(amounts), 0) AS row_count,
    list_sum(amounts)::DECIMAL(28, 2) AS amount
FROM money

SELECT grouping(order_month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
    grouping(category) = 1 AS all_categories, order_month, region, category,
    count(*) AS order_count, sum(quantity)::BIGINT AS units,
    sum(order_total)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT nullif(customer_id, '')) AS customers
FROM sales LEFT JOIN product_catalog USING (product_id)
GROUP BY CUBE (order_month, region, category)
HAVING count(*) > 0

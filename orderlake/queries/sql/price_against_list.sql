SELECT category, order_month, count(*) AS order_count,
    count(*) FILTER (unit_price < list_price) AS below_list,
    count(*) FILTER (unit_price > list_price) AS above_list,
    sum(order_total)::DECIMAL(28, 2) AS revenue, sum(quantity * list_price) AS list_value,
    (list_value - revenue)::DOUBLE / nullif(list_value, 0) AS discount_rate
FROM sales JOIN product_catalog USING (product_id)
WHERE list_price IS NOT NULL
GROUP BY category, order_month

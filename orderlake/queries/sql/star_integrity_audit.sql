SELECT 'customer_missing' AS problem, customer_id AS id_value, count(*) AS orders,
    sum(order_total)::DECIMAL(28, 2) AS amount
FROM merged ANTI JOIN sales USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'product_missing', product_id, count(*), sum(order_total)::DECIMAL(28, 2)
FROM merged ANTI JOIN product_catalog USING (product_id)
GROUP BY product_id
UNION ALL
SELECT 'product_unused', product_id, 0, 0
FROM product_catalog ANTI JOIN merged USING (product_id)

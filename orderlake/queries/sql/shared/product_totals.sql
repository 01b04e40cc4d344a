SELECT product_id, sum(quantity)::BIGINT AS units, sum(order_total)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL

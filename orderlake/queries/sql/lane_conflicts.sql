WITH views AS (
    SELECT * FROM ranked
    WHERE order_id <> ''
    QUALIFY load_rank = min(load_rank) OVER (PARTITION BY order_id, lane)
)
SELECT order_id, count(*)::INTEGER AS lanes,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
        if(count(DISTINCT [order_status]) > 1, 'order_status', NULL),
        if(count(DISTINCT [region]) > 1, 'region', NULL)
    ) AS differing,
    min(order_total) AS min_total, max(order_total) AS max_total
FROM views
GROUP BY order_id
HAVING differing <> ''

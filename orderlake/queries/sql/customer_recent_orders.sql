SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC)::INTEGER
        AS position,
    order_id, product_id, order_status, order_total, region, created_at
FROM merged
WHERE customer_id <> ''
QUALIFY position <= 5

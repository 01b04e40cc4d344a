SELECT customer_id || '#' || order_date AS row_key, order_id, product_id,
    staged_streaming.order_total::VARCHAR AS order_total, order_status AS status, region
FROM staged_streaming
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, order_date
    ORDER BY ingested_at DESC, updated_at DESC, order_id DESC, product_id DESC, quantity DESC,
        unit_price DESC, staged_streaming.order_total DESC, order_status DESC, region DESC
) = 1

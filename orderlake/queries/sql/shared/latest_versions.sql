SELECT * FROM loadable
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, product_id DESC, quantity DESC, order_status DESC,
        customer_id DESC, unit_price DESC, created_at DESC, region DESC
) = 1

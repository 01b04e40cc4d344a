UNPIVOT (
    SELECT count(order_id) - count(DISTINCT order_id) AS unique_order_id,
        count(*) - count(COLUMNS(*)) AS 'not_null_\0',
        count(*) FILTER (length(order_id) > 36) AS length_order_id,
        count(*) FILTER (length(customer_id) > 36) AS length_customer_id,
        count(*) FILTER (length(product_id) > 36) AS length_product_id,
        count(*) FILTER (length(order_status) > 20) AS length_order_status,
        count(*) FILTER (length(region) > 20) AS length_region,
        count(*) FILTER (quantity <= 0) AS positive_quantity,
        count(*) FILTER (unit_price < 0) AS nonnegative_price,
        count(*) FILTER (order_status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'))
            AS known_status
    FROM db_orders
) ON COLUMNS(*) INTO NAME rule VALUE violation_count

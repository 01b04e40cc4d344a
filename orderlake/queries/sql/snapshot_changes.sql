WITH fresh AS (
    SELECT * REPLACE (trim(region, ' ') AS region),
        quantity * unit_price::DECIMAL(20, 2) AS order_total
    FROM latest_versions
), compared AS (
    SELECT order_id,
        CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(',',
            if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
            if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
            if(o.quantity IS DISTINCT FROM n.quantity, 'quantity', NULL),
            if(o.unit_price IS DISTINCT FROM n.unit_price, 'unit_price', NULL),
            if(o.order_status IS DISTINCT FROM n.order_status, 'order_status', NULL),
            if(o.region IS DISTINCT FROM n.region, 'region', NULL),
            if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL),
            if(o.updated_at IS DISTINCT FROM n.updated_at, 'updated_at', NULL)
        ) END AS changed_columns,
        o.order_status AS old_status, n.order_status AS new_status,
        (coalesce(n.order_total, 0) - coalesce(o.order_total, 0))::DECIMAL(28, 2) AS total_change
    FROM staged_batch AS o FULL JOIN fresh AS n USING (order_id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''

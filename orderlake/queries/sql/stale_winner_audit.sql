WITH newest AS (
    SELECT * FROM ranked
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, load_rank) = 1
)
SELECT order_id, k.source AS kept_source, k.order_status AS kept_status,
    k.updated_at AS kept_updated_at, n.source AS newest_source, n.order_status AS newest_status,
    n.updated_at AS newest_updated_at,
    (if(k.order_status <> 'CANCELLED', k.order_total, 0)::DECIMAL(28, 2)
        - if(n.order_status <> 'CANCELLED', n.order_total, 0))::DECIMAL(28, 2) AS revenue_error
FROM merged AS k JOIN newest AS n USING (order_id)
WHERE order_id <> '' AND k.order_status IS DISTINCT FROM n.order_status

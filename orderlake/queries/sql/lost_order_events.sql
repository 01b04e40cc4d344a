WITH implied AS (
    SELECT order_id, 'PLACED' AS order_status, min(updated_at) AS due_before
    FROM order_events
    GROUP BY order_id
    UNION ALL
    SELECT order_id, 'SHIPPED', min(updated_at)
    FROM order_events
    WHERE order_status = 'DELIVERED'
    GROUP BY order_id
)
SELECT order_id, order_status AS lost_status,
    EXISTS (
        SELECT * FROM staged AS other
        WHERE other.order_id = implied.order_id AND other.order_status = implied.order_status
    ) AS known_elsewhere,
    due_before
FROM implied ANTI JOIN order_events USING (order_id, order_status)

SELECT order_id, min(updated_at) FILTER (order_status = 'PLACED') AS placed_at,
    placed_at + INTERVAL 72 HOURS AS deadline,
    min(updated_at) FILTER (order_status IN ('SHIPPED', 'DELIVERED', 'CANCELLED')) AS resolved_at
FROM order_events
GROUP BY order_id
HAVING deadline < coalesce(resolved_at, (SELECT max(updated_at) FROM order_events))

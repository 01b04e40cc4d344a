WITH placements AS (
    SELECT order_id, region, updated_at AS placed_at
    FROM order_events
    WHERE order_status = 'PLACED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, region DESC) = 1
), durations AS (
    SELECT order_id, p.region, placed_at, order_status AS milestone,
        min(epoch_us(updated_at) - epoch_us(placed_at)) / 3.6e9 AS took
    FROM placements AS p JOIN order_events USING (order_id)
    WHERE order_status IN ('SHIPPED', 'DELIVERED') AND updated_at >= placed_at
    GROUP BY ALL
)
SELECT region, date_trunc('month', placed_at AT TIME ZONE 'UTC')::DATE AS placed_month, milestone,
    count(*) AS orders, list(took ORDER BY took)[(count(*) + 1) // 2] AS median_hours,
    list(took ORDER BY took)[(9 * count(*) + 9) // 10] AS p90_hours
FROM durations
GROUP BY region, placed_month, milestone

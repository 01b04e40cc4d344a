WITH dated AS (
    SELECT *, (updated_at AT TIME ZONE 'UTC')::DATE AS event_date FROM order_events
), placements AS (
    SELECT * FROM dated
    WHERE order_status = 'PLACED'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at, region DESC, order_total DESC
    ) = 1
), departures AS (
    SELECT order_id, min(event_date) AS left_on
    FROM dated
    WHERE order_status IN ('SHIPPED', 'DELIVERED', 'CANCELLED')
    GROUP BY ALL
), waiting AS (
    SELECT region, order_total, event_date, unnest(range(
        event_date, coalesce(left_on, (SELECT max(event_date) + 1 FROM dated)), INTERVAL 1 DAY
    ))::DATE AS backlog_date
    FROM placements LEFT JOIN departures USING (order_id)
)
SELECT backlog_date, region, count(*) AS open_orders,
    sum(order_total)::DECIMAL(28, 2) AS open_value,
    max(backlog_date - event_date)::INTEGER AS oldest_days
FROM waiting
GROUP BY ALL

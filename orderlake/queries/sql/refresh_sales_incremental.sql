WITH earlier AS (
    SELECT * FROM ranked
    WHERE ingested_at < TIMESTAMPTZ '2025-10-26 00:00:00+00'
    QUALIFY load_rank = min(load_rank) OVER (PARTITION BY order_id)
), sides AS (
    SELECT order_date, region, quantity, order_total, 1 AS was, 0 AS now
    FROM earlier WHERE order_status <> 'CANCELLED'
    UNION ALL
    SELECT order_date, region, quantity, order_total, 0, 1 FROM sales
)
SELECT order_date, region, sum(was)::BIGINT AS old_order_count, sum(now)::BIGINT AS new_order_count,
    sum(was * quantity)::BIGINT AS old_units, sum(now * quantity)::BIGINT AS new_units,
    sum(was * order_total)::DECIMAL(28, 2) AS old_revenue,
    sum(now * order_total)::DECIMAL(28, 2) AS new_revenue
FROM sides
GROUP BY ALL
HAVING old_order_count <> new_order_count OR old_units <> new_units OR old_revenue <> new_revenue

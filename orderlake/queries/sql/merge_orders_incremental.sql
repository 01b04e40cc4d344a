WITH portions AS (
    SELECT *, CASE
        WHEN ingested_at < TIMESTAMPTZ '2025-10-20 00:00:00+00' THEN 0
        WHEN ingested_at < TIMESTAMPTZ '2025-10-26 00:00:00+00' THEN 1
        ELSE 2
    END AS increment
    FROM ranked
    QUALIFY load_rank = min(load_rank) OVER (PARTITION BY order_id, increment)
)
SELECT increment, order_id, if(row_number() OVER history = 1, 'insert', 'update') AS change,
    order_status, order_total, source, ingested_at,
    lag(order_status) OVER history AS previous_status,
    lag(order_total) OVER history AS previous_total
FROM portions
WINDOW history AS (PARTITION BY order_id ORDER BY increment)
QUALIFY increment > 0

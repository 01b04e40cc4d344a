WITH loaded AS (
    SELECT *, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS load_month FROM ranked
), known AS (
    SELECT *
    FROM (SELECT DISTINCT load_month AS close_month FROM loaded)
    JOIN loaded ON load_month <= close_month
    QUALIFY load_rank = min(load_rank) OVER (PARTITION BY close_month, order_id)
)
SELECT close_month, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
    sum(quantity)::BIGINT AS units, sum(order_total)::DECIMAL(28, 2) AS revenue
FROM known
WHERE order_status <> 'CANCELLED'
GROUP BY ALL

WITH arrivals AS (
    SELECT *, max(updated_at) OVER (
        PARTITION BY lane ORDER BY epoch_us(ingested_at) // 3600000000
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen
    FROM staged
    WHERE lane <> 'batch'
), trials AS (
    SELECT *, updated_at < seen - to_hours(delay_hours) AS dropped
    FROM (SELECT *, unnest([1, 6, 24, 72, 168, 720]) AS delay_hours FROM arrivals)
)
SELECT lane, delay_hours, count(*) AS row_count, count(*) FILTER (dropped) AS dropped_rows,
    sum(if(dropped, order_total, 0))::DECIMAL(28, 2) AS dropped_total
FROM trials
GROUP BY ALL

WITH gaps AS (
    SELECT lane, lag(ingested_at) OVER (PARTITION BY lane ORDER BY ingested_at) AS gap_start,
        ingested_at AS gap_end
    FROM staged
    WHERE lane <> 'batch'
    QUALIFY gap_end > gap_start + INTERVAL 6 HOURS
)
SELECT lane, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours,
    count(*) AS catch_up_rows,
    count(*) FILTER (updated_at > gap_start AND updated_at < gap_end) AS delayed_rows
FROM gaps JOIN staged USING (lane)
WHERE ingested_at >= gap_end AND ingested_at < gap_end + INTERVAL 1 HOUR
GROUP BY ALL

WITH marked AS (
    SELECT *, ingested_at < max(ingested_at) OVER () - INTERVAL 720 HOURS
        AND ingested_at < max(ingested_at) OVER (PARTITION BY order_id) AS deleted
    FROM staged
)
SELECT lane, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_month,
    count(*) FILTER (NOT deleted) AS kept_rows, count(*) FILTER (deleted) AS deleted_rows
FROM marked
WHERE lane <> 'batch'
GROUP BY ALL

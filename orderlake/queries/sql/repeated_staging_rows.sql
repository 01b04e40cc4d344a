WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY lane, order_id, customer_id, product_id, quantity, unit_price, order_total,
            order_status, region, created_at, updated_at, order_date, source
        ORDER BY ingested_at
    ) > 1 AS repeated
    FROM staged
    WHERE lane <> 'batch'
)
SELECT lane, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS row_count,
    count(*) FILTER (repeated) AS repeats,
    sum(if(repeated, order_total, 0))::DECIMAL(28, 2) AS repeated_total
FROM marked
GROUP BY ALL

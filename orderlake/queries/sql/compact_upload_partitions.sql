SELECT order_date, region, order_status, count(*) AS row_count, sum(quantity)::BIGINT AS units,
    sum(order_total)::DECIMAL(28, 2) AS amount, max(ingested_at) AS last_ingested_at
FROM staged_uploads
GROUP BY ALL

WITH presence AS (
    SELECT order_id, bool_or(lane = 'batch') AS in_batch,
        bool_or(lane = 'streaming') AS in_streaming,
        bool_or(lane = 'upload') AS in_uploads, count(*) AS n
    FROM staged
    WHERE order_id <> ''
    GROUP BY ALL
)
SELECT in_batch, in_streaming, in_uploads, source AS winning_source, count(*) AS orders,
    sum(n)::BIGINT AS staged_rows, sum(order_total)::DECIMAL(28, 2) AS amount
FROM presence JOIN merged USING (order_id)
GROUP BY ALL

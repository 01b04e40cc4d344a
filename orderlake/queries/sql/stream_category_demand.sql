WITH windowed AS (
    SELECT *, to_timestamp((epoch_us(updated_at) // 21600000000 - unnest(range(4))) * 21600)
        AS window_start
    FROM distinct_placements LEFT JOIN product_catalog USING (product_id)
)
SELECT window_start, category, count(*) AS placements, sum(quantity)::BIGINT AS units,
    sum(order_total)::DECIMAL(28, 2) AS amount
FROM windowed
GROUP BY ALL

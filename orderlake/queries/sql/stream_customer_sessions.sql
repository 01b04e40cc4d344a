WITH gaps AS (
    SELECT *, updated_at > lag(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at)
        + INTERVAL 30 MINUTES AS opens
    FROM distinct_placements
    WHERE customer_id <> ''
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY updated_at) AS session_no
    FROM gaps
)
SELECT customer_id, min(updated_at) AS session_start, max(updated_at) AS session_end,
    count(*) AS placements, sum(quantity)::BIGINT AS units,
    sum(order_total)::DECIMAL(28, 2) AS amount
FROM numbered
GROUP BY customer_id, session_no

WITH changes AS (
    SELECT * FROM (SELECT DISTINCT order_id, updated_at, order_status FROM order_events)
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at, order_status)
), steps AS (
    SELECT order_status AS from_status, lead(order_status) OVER history AS to_status,
        (epoch_us(lead(updated_at) OVER history) - epoch_us(updated_at)) / 3.6e9 AS took
    FROM changes
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at, order_status)
)
SELECT from_status, to_status, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(took) AS mean_hours
FROM steps
GROUP BY from_status, to_status

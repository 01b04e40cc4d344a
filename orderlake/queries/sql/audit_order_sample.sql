SELECT order_id, source, order_month, order_status, order_total,
    count(*) OVER (PARTITION BY source, order_month) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM merged
WHERE order_id <> ''
QUALIFY row_number() OVER (PARTITION BY source, order_month ORDER BY sha256(order_id)) <= 25

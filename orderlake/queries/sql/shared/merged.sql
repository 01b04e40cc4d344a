SELECT * EXCLUDE (lane, load_rank), date_trunc('month', order_date)::DATE AS order_month
FROM ranked
QUALIFY load_rank = min(load_rank) OVER (PARTITION BY order_id)

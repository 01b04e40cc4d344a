SELECT * EXCLUDE (order_month) FROM merged

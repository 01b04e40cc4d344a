SELECT * EXCLUDE (order_month) FROM sales

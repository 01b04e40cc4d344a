SELECT * FROM db_orders WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0

SELECT * FROM merged WHERE order_status <> 'CANCELLED'

SELECT * FROM staged_streaming WHERE order_id <> ''

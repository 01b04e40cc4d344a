SELECT DISTINCT * EXCLUDE (ingested_at) FROM staged_streaming WHERE order_status = 'PLACED'

SELECT * FROM (VALUES
    ('batch', (SELECT count(*) FROM staged_batch)),
    ('streaming', (SELECT count(*) FROM staged_streaming)),
    ('uploads', (SELECT count(*) FROM staged_uploads))
) AS counts (source, order_count)

SELECT *, 'batch' AS lane FROM staged_batch
UNION ALL
SELECT *, 'streaming' FROM staged_streaming
UNION ALL
SELECT *, 'upload' FROM staged_uploads

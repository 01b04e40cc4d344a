SELECT object_id, object_name, first_value(object_id) OVER copies AS original_id,
    object_name = first_value(object_name) OVER copies AS same_name,
    octet_length(content) AS size_bytes
FROM bucket_objects
WHERE starts_with(object_name, 'raw/uploads/') AND octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY finalized_at, object_id)
QUALIFY row_number() OVER copies > 1

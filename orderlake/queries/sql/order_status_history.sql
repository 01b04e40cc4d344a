WITH statuses AS (
    SELECT * FROM staged
    WHERE order_id <> '' AND updated_at IS NOT NULL AND order_status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, updated_at ORDER BY ingested_at DESC, order_status DESC
    ) = 1
), changes AS (
    SELECT * FROM statuses
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at)
)
SELECT order_id, row_number() OVER history AS version_no, order_status, updated_at AS valid_from,
    lead(updated_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY order_id ORDER BY updated_at)

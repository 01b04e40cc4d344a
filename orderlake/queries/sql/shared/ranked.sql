-- Of any staged rows, the one with the lowest load_rank wins the merge.
SELECT *, row_number() OVER (
    ORDER BY ingested_at DESC, updated_at DESC, product_id DESC, quantity DESC, order_status DESC,
        customer_id DESC, unit_price DESC, order_total DESC, region DESC, created_at DESC,
        order_date DESC, source DESC
) AS load_rank
FROM staged

SELECT column_name, id_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM staged) AS total_rows
FROM staged UNPIVOT (id_value FOR column_name IN (order_id, customer_id, product_id))
GROUP BY column_name, id_value
HAVING 500 * count(*) >= (SELECT count(*) FROM staged)

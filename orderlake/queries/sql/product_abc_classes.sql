WITH running AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id NULLS FIRST) AS through,
        sum(greatest(revenue, 0)) OVER () AS total
    FROM product_totals
)
SELECT product_id, units, revenue,
    if(revenue > 0, through::DOUBLE / total, NULL) AS cumulative_share,
    CASE
        WHEN revenue <= 0 THEN 'C'
        WHEN through - revenue < 0.80 * total THEN 'A'
        WHEN through - revenue < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running

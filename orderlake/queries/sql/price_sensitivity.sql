WITH points AS (
    SELECT category, ln(quantity) AS y,
        ln((unit_price * 1000000::BIGINT)::BIGINT / (list_price * 1000000::BIGINT)::BIGINT) AS x
    FROM sales JOIN product_catalog USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND list_price > 0
)
SELECT category, count(*) AS order_count,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS elasticity,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
FROM points
GROUP BY ALL

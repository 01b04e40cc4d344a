WITH spellings AS (
    SELECT region, lower(trim(region, ' ' || chr(9))) AS folded, count(*) AS order_count,
        sum(order_total)::DECIMAL(28, 2) AS revenue
    FROM sales
    WHERE region IS NOT NULL
    GROUP BY ALL
)
SELECT region, if(folded = '', NULL, first_value(region) OVER alike) AS canonical_region,
    order_count, revenue
FROM spellings
WINDOW alike AS (PARTITION BY folded ORDER BY order_count DESC, region)

WITH weeks AS (
    SELECT *, list_sort(list(revenue) OVER (
        PARTITION BY region, weekday(order_date) ORDER BY order_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )) AS earlier
    FROM region_calendar
), centred AS (
    SELECT *, ((earlier[4] + earlier[5]) * 0.5)::DECIMAL(30, 4) AS expected
    FROM weeks
    WHERE len(earlier) = 8
), measured AS (
    SELECT *, list_sort([abs(usual - expected) FOR usual IN earlier]) AS distances FROM centred
)
SELECT region, order_date, revenue, expected,
    ((distances[4] + distances[5]) * 0.5)::DECIMAL(30, 4) AS spread
FROM measured
WHERE spread > 0 AND abs(revenue - expected) > 5 * spread

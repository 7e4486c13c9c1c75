-- Each panel outlet predicted from all other panel rows of its segment.
WITH panel AS (
    SELECT p.*, coalesce(s.sales, 0) AS actual
    FROM (FROM projection_frame, (SELECT DISTINCT qtr FROM combined_fact) WHERE panel = 1) p
    LEFT JOIN (SELECT pchc, qtr, sum(sales) AS sales FROM combined_fact GROUP BY ALL) s
        ON p.pchc IS NOT DISTINCT FROM s.pchc
        AND p.qtr IS NOT DISTINCT FROM s.qtr
), left_out AS (
    SELECT *, sum(actual) OVER others / nullif(sum(est_income) OVER others, 0) AS slope
    FROM panel
    WINDOW others AS (
        PARTITION BY seg, qtr ORDER BY pchc RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
), predicted AS (
    SELECT seg, pchc, qtr, actual AS actual_sales, max(slope) * avg(est_income) AS unfloored FROM left_out GROUP BY ALL
)
SELECT * EXCLUDE (unfloored), if(unfloored < 0, 0, unfloored) AS predicted_sales,
       predicted_sales / nullif(actual_sales, 0) AS ratio
FROM predicted

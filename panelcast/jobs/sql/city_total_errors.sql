-- The error of each city's total: of the slopes, of the predicted outlets around them, and of the imputed outlets.
WITH outlets AS (
    SELECT pchc, qtr, imputed, sum(sales) AS y FROM combined_fact GROUP BY ALL
), panel AS (
    SELECT f.pchc, seg, q.qtr, est_income AS x, coalesce(y, 0) AS y, imputed
    FROM projection_frame f CROSS JOIN (SELECT DISTINCT qtr FROM combined_fact) q
    LEFT JOIN outlets o ON o.pchc = f.pchc AND o.qtr IS NOT DISTINCT FROM q.qtr
    WHERE panel = 1
), errors AS (
    SELECT seg, qtr, nullif(sum(y), 0) AS panel_sales,
           sum((y - slope * x) ^ 2) * count(*) / nullif(count(*) - 1, 0) AS squares
    FROM (
        SELECT *, sum(y) OVER fit / nullif(sum(x) OVER fit, 0) AS slope FROM panel WINDOW fit AS (PARTITION BY seg, qtr)
    )
    GROUP BY ALL
), parts AS (
    SELECT p.*, predicted / panel_sales AS uplift, if(predicted > 0, squares * uplift ^ 2, 0) AS of_slope,
           if(predicted > 0, squares * scaled / panel_sales, 0) AS of_scatter
    FROM (
        SELECT city, qtr, seg, sum(sales) AS sales, sum(if(is_actual, 0, sales)) AS predicted,
               sum(if(is_actual, 0, sales * factor)) AS scaled
        FROM projected_rows GROUP BY ALL
    ) p
    LEFT JOIN errors e ON p.seg IS NOT DISTINCT FROM e.seg AND p.qtr IS NOT DISTINCT FROM e.qtr
), both_years AS (
    SELECT qtr, later, earlier * sum(later) OVER (PARTITION BY qtr) / sum(earlier) OVER (PARTITION BY qtr) AS expected
    FROM (SELECT pchc, qtr, sum(sales) AS later FROM observed_fact GROUP BY ALL)
    JOIN (
        SELECT pchc, '2020' || b.qtr[5:] AS qtr, sum(sales) AS earlier
        FROM base_year_fact b WHERE b.qtr IN ('2018Q1', '2018Q2') GROUP BY ALL
    ) USING (pchc, qtr)
    WHERE earlier > 1e-6 AND later > 1e-6
), scatter AS (
    SELECT qtr, sum((later - expected) ^ 2) / sum(expected ^ 2) * 4 / 3 AS relative_variance
    FROM both_years GROUP BY qtr HAVING count(*) > 1
), stakes AS (
    SELECT city, qtr, seg, pchc, sum(own) AS imputed_sales, sum(own + lent) AS stake
    FROM (
        SELECT city, qtr, seg, pchc, sales AS own, 0 AS lent
        FROM projected_rows WHERE is_actual AND pchc IN (SELECT pchc FROM outlets WHERE imputed)
        UNION ALL
        SELECT city, p.qtr, p.seg, pchc, 0, uplift * y
        FROM parts p JOIN panel f ON p.seg IS NOT DISTINCT FROM f.seg AND p.qtr = f.qtr AND imputed
    )
    GROUP BY city, qtr, seg, pchc
), imputation AS (
    SELECT city, qtr, sum(imputed_sales) AS imputed,
           if(sum(stake) = 0, 0, sum(stake ^ 2 * relative_variance)) AS variance
    FROM stakes LEFT JOIN scatter USING (qtr) GROUP BY ALL
), cities AS (
    SELECT city, qtr, sum(sales) AS sales, sum(predicted) AS predicted_sales,
           if(count(of_slope) = count(*), sqrt(sum(of_slope)), NULL) AS slope_error,
           if(count(of_scatter) = count(*), sqrt(sum(of_scatter)), NULL) AS scatter_error
    FROM parts GROUP BY city, qtr
)
SELECT c.city, c.qtr, sales, predicted_sales, coalesce(imputed, 0) AS imputed_sales, slope_error, scatter_error,
       if(isfinite(sales), sqrt(if(imputed IS NULL, 0, variance)), NULL) AS imputation_error,
       sqrt(slope_error ^ 2 + scatter_error ^ 2 + imputation_error ^ 2) AS standard_error,
       standard_error / sales AS relative_error
FROM cities c LEFT JOIN imputation i ON c.city = i.city AND c.qtr = i.qtr

-- Least squares of sales on income with a free intercept.
WITH fits AS (
    SELECT qtr, pack_id, mkt, seg, count(*) AS panel_rows, count(DISTINCT est_income) > 1 AS varied,
           count(DISTINCT round(sales, 6)) = 1 AS flat, max(round(sales, 6)) AS level,
           regr_slope(sales, est_income) AS b, regr_intercept(sales, est_income) AS a, regr_r2(sales, est_income) AS r2
    FROM panel_sales_grid
    GROUP BY ALL
)
SELECT qtr, pack_id, mkt, seg, panel_rows, if(varied, if(flat, 0, b), NULL) AS slope,
       if(varied, if(flat, level, a), NULL) AS intercept, if(varied AND NOT flat, r2, NULL) AS r_squared
FROM fits

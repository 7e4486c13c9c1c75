-- Mean sales over mean income.
SELECT qtr, pack_id, mkt, seg, count(*) AS panel_rows, count(*) FILTER (sales > 0) AS selling_rows,
       nullif(avg(sales) / if(avg(est_income) = 0, 0, avg(est_income)), 'NaN') AS slope, 0::DOUBLE AS intercept
FROM panel_sales_grid
GROUP BY ALL

-- Observed, imputed and predicted sales per city, quarter and pack.
SELECT province, city, qtr, pack_id, sum(if(is_actual AND reports, sales, 0)) AS observed_sales,
       sum(if(is_actual AND NOT reports, sales, 0)) AS imputed_sales, sum(if(is_actual, 0, sales)) AS predicted_sales,
       observed_sales / sum(sales) AS observed_share
FROM (SELECT *, pchc IN (SELECT pchc FROM observed_fact) AS reports FROM projected_rows)
GROUP BY province, city, qtr, pack_id

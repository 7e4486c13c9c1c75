-- The cells in both the history and the new summary.
WITH cells AS (
    SELECT is_new, [pack_id, channel, province, city, qtr, mkt] AS cell, pack_id, channel, province, city, qtr, mkt,
           coalesce(sum(units), 0) AS units, coalesce(sum(sales), 0) AS sales
    FROM (
        SELECT false AS is_new, * FROM delivery_history UNION ALL BY NAME SELECT true AS is_new, * FROM market_summary
    )
    GROUP BY ALL
)
SELECT n.* EXCLUDE (is_new, cell, units, sales), e.units AS earlier_units, e.sales AS earlier_sales,
       n.units AS new_units, n.sales AS new_sales, if(e.sales > 1e-6, n.sales / e.sales - 1, NULL) AS sales_change
FROM cells n JOIN cells e ON n.cell IS NOT DISTINCT FROM e.cell
WHERE n.is_new AND NOT e.is_new

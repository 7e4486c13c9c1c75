-- The totals of three stages side by side.
WITH sums AS (
    SELECT stage, province, city, qtr, pack_id,
           if(abs(sum(units)) >= 1e-6, sum(units), 0) AS units, if(abs(sum(sales)) >= 1e-6, sum(sales), 0) AS sales
    FROM (
        SELECT 1 AS stage, * FROM observed_fact
        UNION ALL BY NAME SELECT 2 AS stage, * FROM combined_fact
        UNION ALL BY NAME SELECT 3 AS stage, * FROM priced_fact
    )
    GROUP BY ALL
), wide AS (
    SELECT province, city, qtr, pack_id,
           max(units) FILTER (stage = 1) AS units_raw, max(sales) FILTER (stage = 1) AS sales_raw,
           max(units) FILTER (stage = 2) AS units_imp, max(sales) FILTER (stage = 2) AS sales_imp,
           max(units) FILTER (stage = 3) AS units_proj, max(sales) FILTER (stage = 3) AS sales_proj
    FROM sums GROUP BY ALL
)
SELECT w.*, nullif(sales_imp / if(sales_raw = 0, 0, sales_raw), 'NaN') AS sales_imp_rate,
       nullif(sales_proj / if(sales_imp = 0, 0, sales_imp), 'NaN') AS sales_proj_rate, m.* EXCLUDE (pack_id)
FROM wide w LEFT JOIN product_master m ON w.pack_id = m.pack_id

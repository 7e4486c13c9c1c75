-- Growth of the outlets with rows in the same quarter of both years.
WITH both_years AS (
    SELECT pchc, molecule_desc, qtr, 0 AS base_sales, sales AS target_sales
    FROM observed_fact LEFT JOIN molecule_labels USING (pack_id)
    UNION ALL
    SELECT pchc, molecule_desc, replace(qtr, '2018', '2020'), sales, 0 FROM base_year_fact
), counting AS (
    SELECT DISTINCT o.pchc, o.city, o.qtr
    FROM observed_fact o SEMI JOIN base_year_fact b ON b.pchc = o.pchc AND b.qtr = replace(o.qtr, '2020', '2018')
    WHERE o.qtr IN ('2020Q1', '2020Q2')
)
SELECT city, molecule_desc, qtr, count(DISTINCT pchc) AS outlets, sum(base_sales) AS base_sales,
       sum(target_sales) AS target_sales,
       if(sum(base_sales) > 1e-6, sum(target_sales) / sum(base_sales), NULL) AS growth
FROM both_years JOIN counting USING (pchc, qtr)
GROUP BY ALL

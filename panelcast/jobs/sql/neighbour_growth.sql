-- The growth of each imputed outlet's neighbours, per molecule label and quarter.
WITH sales AS (
    SELECT pchc, molecule_desc, qtr, sum(sales) AS sales
    FROM (FROM observed_fact LEFT JOIN molecule_labels USING (pack_id) UNION ALL BY NAME FROM base_year_fact)
    WHERE qtr IN ('2018Q1', '2018Q2', '2020Q1', '2020Q2')
    GROUP BY ALL
), weights AS (
    SELECT pchc, knn_pchc, sum(weight) OVER (PARTITION BY province, city, pchc, knn_level) AS weight
    FROM outlet_neighbours
), weighted AS (
    SELECT w.pchc, molecule_desc, '2018' || q AS qtr,
           sum(if(s.qtr = '2018' || q, sales * weight, 0)) AS earlier,
           sum(if(s.qtr = '2020' || q, sales * weight, 0)) AS later
    FROM weights w JOIN sales s ON s.pchc = w.knn_pchc, (VALUES ('Q1'), ('Q2')) quarters(q)
    GROUP BY ALL
)
SELECT pchc, molecule_desc, qtr,
       if(earlier <> 0 AND round(later / earlier, 12) BETWEEN 0.1 AND 10, later / earlier, 1) AS growth
FROM weighted

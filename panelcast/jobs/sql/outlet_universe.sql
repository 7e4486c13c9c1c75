-- The outlets whose place and income are fully known.
WITH candidates AS (
    SELECT *, row_number() OVER (ORDER BY source, yr, ym, qtr, province, city, district, hospital) AS n
    FROM (
        SELECT 0 AS source, * FROM combined_fact
        UNION ALL BY NAME
        SELECT if(name_source = 'outlet_name', 1, 2) AS source, * FROM outlet_name_map
    )
), outlets AS (
    SELECT pchc, first(province ORDER BY n) AS province, first(city ORDER BY city IS NULL, n) AS city,
           first(district ORDER BY district IS NULL, n) AS district,
           first(drug_income_k ORDER BY drug_income_k IS NULL, n) AS drug_income_k
    FROM candidates
    GROUP BY pchc
)
SELECT *, (pchc IN (SELECT pchc FROM observed_fact))::INT AS flag_sample FROM outlets WHERE COLUMNS(*) IS NOT NULL

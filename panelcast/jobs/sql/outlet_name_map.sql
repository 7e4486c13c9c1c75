-- The first code and first known income of each name in each place.
SELECT name_source, province, city, district, hospital, first(pchc ORDER BY row_no) AS pchc,
       first(drug_income_k ORDER BY row_no) FILTER (drug_income_k IS NOT NULL) AS drug_income_k
FROM (
    SELECT 'outlet_name' AS name_source, outlet_name AS hospital, * FROM outlet_register
    UNION ALL
    SELECT 'alt_name', alt_name, * FROM outlet_register
)
WHERE hospital IS NOT NULL AND pchc IS NOT NULL
GROUP BY ALL

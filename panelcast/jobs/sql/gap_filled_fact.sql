-- The observed fact, with each outlet's skipped months filled by its mean over the months that it reported.
WITH months AS (
    SELECT printf('2020%02d', m) AS ym, if(m <= 3, '2020Q1', '2020Q2') AS qtr FROM range(1, 7) r(m)
), reported AS (
    FROM observed_fact SEMI JOIN months USING (ym)
), means AS (
    SELECT province, city, district, pchc, pack_id,
           if(abs(sum(units)) < 1e-6, 0, sum(units)) / any_value(n) AS units,
           if(abs(sum(sales)) < 1e-6, 0, sum(sales)) / any_value(n) AS sales
    FROM reported JOIN (SELECT pchc, count(DISTINCT ym) AS n FROM reported GROUP BY pchc) USING (pchc)
    GROUP BY ALL
)
SELECT *, false AS filled FROM observed_fact
UNION ALL BY NAME
SELECT '2020' AS yr, *, true AS filled FROM (FROM means, months) ANTI JOIN reported USING (pchc, ym)

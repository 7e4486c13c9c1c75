-- The carried rows in the target year, their highest growth replaced by the central mean.
WITH bounded AS (
    FROM carried_rows, (SELECT quantile_cont(growth, [0.25, 0.75, 0.9]) AS q FROM carried_rows)
), trimmed AS (
    SELECT * REPLACE (if(growth > q[3] + 1e-9, central, growth) AS growth)
    FROM bounded, (SELECT avg(growth) AS central FROM bounded WHERE growth BETWEEN q[1] - 1e-9 AND q[2] + 1e-9)
)
SELECT '2020' AS yr, replace(ym, '2018', '2020') AS ym, replace(qtr, '2018', '2020') AS qtr,
       province, city, district, pchc, pack_id, units * growth AS units, sales * growth AS sales, growth
FROM trimmed

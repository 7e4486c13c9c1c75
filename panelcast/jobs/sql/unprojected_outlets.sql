-- The outlets without projected rows, and why.
WITH listed AS (
    SELECT pchc, bool_or(est_income > 0) AS has_income,
           bool_or(EXISTS (FROM projection_frame p WHERE p.panel = 1 AND p.seg IS NOT DISTINCT FROM f.seg))
               AS has_panel,
           bool_or(EXISTS (
               FROM market_rules r
               WHERE kind = 'factor' AND r.mkt = f.mkt AND r.seg IS NOT DISTINCT FROM f.seg AND rule_value IS NOT NULL
           )) AS has_factor
    FROM projection_frame f
    GROUP BY pchc
)
SELECT pchc, CASE
    WHEN has_panel IS NULL THEN 'not_in_frame'
    WHEN has_income IS NOT TRUE THEN 'no_income'
    WHEN NOT has_panel THEN 'no_panel'
    WHEN NOT has_factor THEN 'no_factor'
    ELSE 'other' END AS reason, coalesce(sales, 0) AS lost_sales
FROM listed FULL JOIN (SELECT pchc, sum(sales) AS sales FROM combined_fact GROUP BY pchc) USING (pchc)
WHERE pchc IS NOT NULL AND pchc NOT IN (SELECT pchc FROM projected_fact WHERE pchc IS NOT NULL)

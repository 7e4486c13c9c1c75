-- The outlets to project to, with segments and panel flags.
WITH outlets AS (
    SELECT c.pchc, c.province, c.city, u.district, est_income, 'CA' AS mkt,
           (coalesce(c.pchc IN (SELECT pchc FROM combined_fact), false) AND est_income IS NOT NULL)::INT AS panel_all
    FROM outlet_covariates c LEFT JOIN outlet_universe u ON c.pchc = u.pchc
    WHERE c.city IN (SELECT city FROM market_rules WHERE kind = 'target_city')
)
SELECT o.* EXCLUDE (panel_all), coalesce(r.seg, CASE o.city WHEN '澜浦' THEN 1 WHEN '榕湾' THEN 6 END) AS seg, panel_all,
       if(x.pchc IS NOT NULL OR o.pchc IN (SELECT pchc FROM outlet_outliers WHERE list_name = 'manual'), 0, panel_all)
           AS panel
FROM outlets o
LEFT JOIN (FROM market_rules WHERE kind = 'segment') r ON o.province IS NOT DISTINCT FROM r.province
    AND o.city IS NOT DISTINCT FROM r.city
    AND (o.city NOT IN ('澜浦', '榕湾') OR o.district IS NOT DISTINCT FROM r.district)
LEFT JOIN (FROM outlet_outliers WHERE mkt = 'CA' AND list_name <> 'manual') x ON x.pchc = o.pchc

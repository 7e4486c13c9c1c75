-- The base-period rows of the outlets to impute, with their capped growth.
SELECT b.*, least(coalesce(g.growth, 0), 3) AS growth
FROM base_year_fact b
LEFT JOIN neighbour_growth g ON b.pchc IS NOT DISTINCT FROM g.pchc
    AND b.molecule_desc IS NOT DISTINCT FROM g.molecule_desc
    AND b.qtr IS NOT DISTINCT FROM g.qtr
WHERE b.qtr IN ('2018Q1', '2018Q2') AND b.pchc IN (SELECT pchc FROM outlet_profiles WHERE panel_role = 'test')

-- Every frame row with every quarter and pack, and its actual sales.
SELECT g.*, coalesce(s.sales, 0) AS sales
FROM (
    FROM projection_frame, (SELECT DISTINCT qtr FROM combined_fact), (SELECT DISTINCT pack_id FROM combined_fact)
) g
LEFT JOIN (SELECT pchc, qtr, pack_id, sum(sales) AS sales FROM combined_fact GROUP BY ALL) s
    ON g.pchc IS NOT DISTINCT FROM s.pchc
    AND g.qtr IS NOT DISTINCT FROM s.qtr
    AND g.pack_id IS NOT DISTINCT FROM s.pack_id

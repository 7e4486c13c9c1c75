-- The history with the summary merged into it.
SELECT *, 'summary' AS origin FROM market_summary
UNION ALL BY NAME
SELECT *, 'history' AS origin
FROM delivery_history h
ANTI JOIN market_summary s ON h.pack_id IS NOT DISTINCT FROM s.pack_id
    AND h.channel IS NOT DISTINCT FROM s.channel
    AND h.province IS NOT DISTINCT FROM s.province
    AND h.city IS NOT DISTINCT FROM s.city
    AND h.qtr IS NOT DISTINCT FROM s.qtr
    AND h.mkt IS NOT DISTINCT FROM s.mkt

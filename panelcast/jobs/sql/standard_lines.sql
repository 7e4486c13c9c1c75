-- The purchase lines of both feeds, and whether their pack and city are in scope.
SELECT *,
       coalesce(pack_id IN (SELECT pack_id FROM market_rules WHERE kind = 'market_pack'), false) AS in_market,
       coalesce(city IN (SELECT city FROM market_rules WHERE kind = 'target_city'), false) AS in_cities
FROM (SELECT 'province' AS feed, * FROM province_feed_standard UNION ALL SELECT 'city', * FROM city_feed_standard)

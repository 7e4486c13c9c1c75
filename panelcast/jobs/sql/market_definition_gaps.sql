-- The packs that share a molecule with a market but are not in it, with their audited sales.
WITH members AS (
    SELECT DISTINCT if(kind = 'market_pack', 'CA', mkt) AS market, pack_id
    FROM market_rules WHERE kind IN ('market_pack', 'other_pack')
), recipes AS (
    SELECT lpad(pack_id, greatest(7, length(pack_id))::INT, '0') AS pack_id,
           list_sort(list(DISTINCT molecule_id)) AS ids
    FROM pack_molecules WHERE pack_id IS NOT NULL AND molecule_id IS NOT NULL GROUP BY ALL
), markets AS (
    SELECT market, list(pack_id) AS packs, list(ids) AS own_recipes
    FROM members JOIN recipes USING (pack_id) WHERE market IS NOT NULL GROUP BY ALL
), audited AS (
    SELECT pack_id, sum(money) AS money, max(upper(figure[2:7])) FILTER (money > 0) AS last_sold_qtr
    FROM (UNPIVOT (SELECT pack_id, COLUMNS('_renminbi$') FROM market_audit) ON COLUMNS('_renminbi$')
          INTO NAME figure VALUE money)
    GROUP BY pack_id
)
SELECT market AS mkt, r.pack_id, len(ids) AS molecules,
       len(list_intersect(ids, flatten(own_recipes))) AS shared_molecules,
       list_contains(own_recipes, ids) AS same_recipe, coalesce(money, 0) AS audit_sales, last_sold_qtr
FROM markets CROSS JOIN recipes r LEFT JOIN audited a ON r.pack_id = a.pack_id
WHERE shared_molecules > 0 AND NOT list_contains(packs, r.pack_id)

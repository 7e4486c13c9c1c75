-- Which lookups know each market pack, and what was observed of it.
SELECT p.pack_id,
       EXISTS (FROM sku_lookup WHERE lpad(pack_id, greatest(7, length(pack_id))::INT, '0') = p.pack_id)
           AS in_sku_lookup,
       EXISTS (FROM pack_reference_load WHERE pack_id = p.pack_id) AS in_reference,
       EXISTS (FROM molecule_labels WHERE pack_id = p.pack_id) AS in_molecules,
       EXISTS (FROM market_audit WHERE pack_id = p.pack_id) AS in_audit,
       (SELECT count(DISTINCT pchc) FROM observed_fact WHERE pack_id = p.pack_id) AS outlets,
       (SELECT coalesce(sum(sales), 0) FROM observed_fact WHERE pack_id = p.pack_id) AS sales
FROM (SELECT DISTINCT pack_id FROM market_rules WHERE kind = 'market_pack' AND pack_id IS NOT NULL) p

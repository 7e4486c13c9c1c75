-- The audit of the market's packs, one row per quarter.
SELECT pack_id,
       unnest(['2018Q1', '2018Q2', '2018Q3', '2018Q4', '2019Q1', '2019Q2', '2019Q3', '2019Q4', '2020Q1', '2020Q2'])
           AS qtr,
       atc3_code AS atc3, 'CA' AS mkt, molecule_desc,
       regexp_replace(left(prd_desc, -3), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS prod_desc_en, pck_desc, corp_desc,
       unnest([*COLUMNS('^y(2018q.|2019q.|2020q[12])_unit$')]) AS units,
       unnest([*COLUMNS('^y(2018q.|2019q.|2020q[12])_renminbi$')]) AS sales
FROM market_audit
WHERE pack_id IN (SELECT pack_id FROM market_rules WHERE kind = 'market_pack')

-- The delivery's distinct figures with the audit's attributes.
FROM (
    SELECT DISTINCT pack_id, channel, province, city, qtr, mkt, prod_desc_cn, sales, units, dosage_units
    FROM market_delivery
)
JOIN (
    SELECT DISTINCT pack_id, atc3, molecule_desc, prod_desc_en, pck_desc, corp_desc
    FROM audit_long WHERE atc3 IS NOT NULL
) USING (pack_id)

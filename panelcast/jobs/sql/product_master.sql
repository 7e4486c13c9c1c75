-- Each audited pack's descriptions and form codes.
SELECT pack_id, corp_id, corp_desc, mnf_type, mnftype_desc, mnf_desc, atc4_code, nfc123_code, prd_desc, pck_desc,
       molecule_desc
FROM (
    SELECT DISTINCT pack_id, corp_id, corp_desc, mnf_type, mnftype_desc, mnf_desc, atc3_code, atc4_code,
           molecule_desc, prd_desc, pck_desc
    FROM market_audit
    WHERE pack_id IS NOT NULL
)
LEFT JOIN (SELECT DISTINCT pack_id, nfc123_code FROM pack_reference_load) USING (pack_id)

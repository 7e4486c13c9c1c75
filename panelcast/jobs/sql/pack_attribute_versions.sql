-- Each pack's attributes as dated versions.
WITH quarters AS (
    SELECT *, [atc3, molecule_desc, prod_desc_en, prod_desc_cn, pck_desc, corp_desc] AS attributes
    FROM delivery_history
    WHERE pack_id IS NOT NULL AND regexp_full_match(qtr, '[0-9]{4}Q[1-4]')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pack_id, qtr
        ORDER BY province, city, atc3, molecule_desc, prod_desc_en, prod_desc_cn, pck_desc, corp_desc
    )
), starts AS (
    FROM quarters QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY pack_id ORDER BY qtr)
)
SELECT pack_id, row_number() OVER pack::INT AS version_no, qtr AS valid_from, lead(qtr) OVER pack AS valid_to,
       atc3, molecule_desc, prod_desc_en, prod_desc_cn, pck_desc, corp_desc
FROM starts
WINDOW pack AS (PARTITION BY pack_id ORDER BY qtr)

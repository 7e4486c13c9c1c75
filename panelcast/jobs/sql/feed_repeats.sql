-- First copies, repeats within an upload and resent copies of the province lines.
SELECT province, city, ym, count(*) AS total_rows, count(*) FILTER (copy = 1) AS distinct_lines,
       count(*) FILTER (copy > 1 AND upload = 1) AS same_upload_rows, count(*) FILTER (upload > 1) AS resent_rows,
       coalesce(sum(amount), 0) AS total_amount, coalesce(sum(amount) FILTER (copy > 1), 0) AS removed_amount
FROM (
    SELECT *, row_number() OVER line AS copy, rank() OVER line AS upload
    FROM province_feed
    WINDOW line AS (
        PARTITION BY hospital_name, yr, qtr, ym, province, city, county,
                     molecule_desc, prd_desc, spec, dosage, pack, mnf_desc, volume, amount
        ORDER BY received_at
    )
)
GROUP BY ALL

-- Each outlet's runs of months without a row.
SELECT pchc, city, min(mon)::VARCHAR AS first_ym, max(mon)::VARCHAR AS last_ym, count(*)::INT AS months
FROM (
    SELECT *, mon - row_number() OVER (PARTITION BY pchc ORDER BY mon) AS run
    FROM (SELECT DISTINCT pchc, city FROM observed_fact) o, range(202001, 202007) months(mon)
    WHERE NOT EXISTS (FROM observed_fact f WHERE f.pchc = o.pchc AND f.ym = mon::VARCHAR)
)
GROUP BY pchc, city, run

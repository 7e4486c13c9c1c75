-- The observed and imputed rows that are net purchases.
FROM (
    SELECT *, false AS imputed FROM observed_fact
    UNION ALL
    SELECT * EXCLUDE (growth), true FROM imputed_rows
)
WHERE units > 0 AND sales > 0

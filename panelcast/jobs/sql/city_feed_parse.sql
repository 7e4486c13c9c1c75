-- Each raw city line with its verdict and, if it is a purchase, its values.
WITH split AS (
    SELECT line_id, layout,
           regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),){5}') AS well_formed,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM city_feed_lines
), unquoted AS (
    SELECT *, [nullif(nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ''), 'NA') FOR x IN raw] AS f
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN f[1] IN ('period', 'date') THEN 'header'
        WHEN f[1] IS NULL THEN 'bad_period'
        WHEN layout = 'monthly' AND NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}') THEN 'bad_period'
        WHEN layout <> 'monthly' AND NOT regexp_matches(f[1], '^[0-9]{6}') THEN 'bad_period'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        WHEN NOT regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM unquoted
)
SELECT line_id, status, if(layout = 'monthly', f[1][1:4] || lpad(f[1][6:], 2, '0'), f[1][1:6]) AS ym,
       f[2] AS hospital, f[3] AS pfc, TRY_CAST(f[4] AS DOUBLE) AS units, TRY_CAST(f[5] AS DOUBLE) AS sales
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'

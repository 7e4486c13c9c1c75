-- All pairs of an unmapped and a listed name in one city that differ by at most one character, tried at each position.
WITH pairs AS (
    SELECT u.city, u.hospital AS a, m.hospital AS b, m.pchc, unnest(range(length(u.hospital) + 1)) AS n
    FROM (SELECT DISTINCT city, hospital FROM unmapped_outlets) u
    JOIN outlet_name_map m ON u.city = m.city AND abs(length(u.hospital) - length(m.hospital)) <= 1
)
SELECT DISTINCT city, a AS hospital, b AS candidate_name, pchc, (a <> b)::INT AS edit_distance
FROM pairs
WHERE left(a, n) = left(b, n)
  AND (substr(a, n + 2) IN (substr(b, n + 1), substr(b, n + 2)) OR substr(a, n + 1) = substr(b, n + 2))

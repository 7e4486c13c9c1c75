-- The three nearest train profiles of each test profile, by comparing all pairs.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY province, city, district, pchc) AS id, * FROM outlet_profiles
), months AS (
    SELECT id, panel_role, unnest(range(12)) AS mon,
           unnest([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]) AS sales
    FROM numbered
), points AS (
    SELECT id, list(coalesce(sales / spread, 0) ORDER BY mon) AS point
    FROM months
    LEFT JOIN (
        SELECT mon, stddev_samp(sales) AS spread
        FROM months WHERE panel_role = 'train' GROUP BY mon HAVING min(sales) < max(sales)
    ) USING (mon)
    GROUP BY id
), scaled AS (
    FROM numbered JOIN points USING (id)
), nearest AS (
    SELECT q.id, c.pchc AS knn_pchc, list_distance(q.point, c.point) AS distance,
           row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.point, c.point), c.id)::INT AS knn_level
    FROM scaled q, scaled c
    WHERE q.panel_role = 'test' AND c.panel_role = 'train'
    QUALIFY knn_level <= 3
)
SELECT province, city, district, pchc, knn_level, knn_pchc, distance,
       (1 / (distance + 1)) / sum(1 / (distance + 1)) OVER (PARTITION BY id) AS weight
FROM nearest JOIN numbered USING (id)

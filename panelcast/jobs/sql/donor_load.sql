-- The imputed outlets and sales that rest on each neighbour.
SELECT knn_pchc, count(DISTINCT pchc) AS recipients, sum(share) AS total_weight,
       coalesce(sum(share * sales), 0) AS imputed_sales
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY pchc) AS share FROM outlet_neighbours)
LEFT JOIN (SELECT pchc, sum(sales) AS sales FROM combined_fact WHERE imputed GROUP BY pchc) USING (pchc)
GROUP BY knn_pchc

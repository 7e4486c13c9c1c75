-- Each pack's label by the dictionary, beside the one by its own names.
WITH uses AS (
    SELECT lpad(pack_id, greatest(7, length(pack_id))::INT, '0') AS pack_id, molecule_id,
           (SELECT count(*) FROM molecule_dictionary d WHERE d.molecule_id IS NOT DISTINCT FROM m.molecule_id)
               AS entries
    FROM pack_molecules m
), renamed AS (
    SELECT pack_id, string_agg(coalesce(molecule_desc, 'NA'), '+' ORDER BY molecule_desc NULLS LAST) AS molecule_desc
    FROM uses u LEFT JOIN molecule_dictionary d ON d.molecule_id IS NOT DISTINCT FROM u.molecule_id
    GROUP BY ALL
), doubts AS (
    SELECT pack_id, count(*) FILTER (entries = 0) AS unknown_rows, count(*) FILTER (entries > 1) AS ambiguous_rows
    FROM uses GROUP BY ALL
)
SELECT r.*, unknown_rows, ambiguous_rows, l.molecule_desc AS previous_desc,
       r.molecule_desc <> l.molecule_desc AS changed
FROM renamed r
JOIN doubts d ON r.pack_id IS NOT DISTINCT FROM d.pack_id
JOIN molecule_labels l ON r.pack_id IS NOT DISTINCT FROM l.pack_id

-- Each pack's molecules as one ordered label.
SELECT lpad(pack_id, greatest(7, length(pack_id))::INT, '0') AS pack_id,
       string_agg(coalesce(molecule_desc, 'NA'), '+' ORDER BY molecule_desc NULLS LAST) AS molecule_desc
FROM pack_molecules
GROUP BY ALL

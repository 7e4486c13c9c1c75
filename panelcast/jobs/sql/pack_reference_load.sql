-- The pack code list with padded codes and without repeats.
SELECT lpad(pack_id, greatest(7, length(pack_id))::INT, '0') AS pack_id, nfc123_code, pack_size, local_name,
       count(*) AS source_rows
FROM pack_reference
GROUP BY ALL

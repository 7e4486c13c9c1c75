-- Sales per frame row, quarter and pack.
SELECT * EXCLUDE (is_actual, factor) FROM projected_rows

-- What dim_current_by_flag returns, in DuckDB's SQL.
SELECT * FROM stored_dim_property
WHERE lower(trim(is_current, E' \t\n\f\r' || chr(11))) IN ('t', 'true', 'y', 'yes', '1')

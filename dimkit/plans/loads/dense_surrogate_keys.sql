-- What dense_surrogate_keys returns, in DuckDB's SQL.
SELECT propertyid AS property_id,
       (SELECT coalesce(max(property_key), 0) FROM stored_dim_property)
       + row_number() OVER (ORDER BY propertyid) AS property_key
FROM (SELECT DISTINCT propertyid FROM raw_listings WHERE propertyid IS NOT NULL)

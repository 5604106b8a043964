-- What property_change_log returns, in DuckDB's SQL.
WITH cells AS (
    SELECT * FROM stored_dim_property
    UNPIVOT INCLUDE NULLS (new_value FOR attribute_name IN (broker_id, property_type, bedrooms, city, price))
)
SELECT property_key, attribute_name, property_id, start_date AS changed_on,
       lag(new_value) OVER history AS old_value, new_value
FROM cells
WINDOW history AS (PARTITION BY property_id, attribute_name ORDER BY start_date, property_key)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value

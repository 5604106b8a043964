-- What dim_property_repair returns, in DuckDB's SQL.
WITH sound AS (
    SELECT *,
           coalesce(lead(start_date) OVER history, DATE '9999-12-31') AS sound_end,
           if(lead(start_date) OVER history IS NULL, 'Y', 'N') AS sound_flag
    FROM stored_dim_property
    WINDOW history AS (PARTITION BY property_id ORDER BY start_date, property_key)
)
SELECT property_key, property_id, broker_id, property_type, bedrooms, city, price, listing_date, start_date,
       sound_end AS end_date, sound_flag AS is_current,
       sound_end <> sound.end_date OR sound_flag <> sound.is_current AS repaired
FROM sound

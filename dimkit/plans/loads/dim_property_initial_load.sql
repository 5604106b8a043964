-- What dim_property_initial_load returns, in DuckDB's SQL.
-- New versions may get any key, so theirs is null here.
WITH listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT NULL::BIGINT AS property_key, property_id, broker_id, property_type, bedrooms, city, price, listing_date,
       DATE '2025-09-15' AS start_date, DATE '9999-12-31' AS end_date, 'Y' AS is_current
FROM listings

-- What curate_properties returns, in DuckDB's SQL.
WITH listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT * EXCLUDE (load_date), TIMESTAMP '2025-09-15' AS updated_date FROM listings

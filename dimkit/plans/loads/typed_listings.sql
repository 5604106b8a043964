-- What typed_listings returns, in DuckDB's SQL.
WITH listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
), typed AS (
    SELECT property_id, broker_id, property_type, city,
           try_cast(regexp_extract(replace(price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS price,
           try_cast(regexp_extract(bedrooms, '^[0-9]{1,2}$') AS INT) AS bedrooms,
           try_strptime(regexp_extract(listing_date, '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y')::DATE AS listing_date
    FROM listings
)
SELECT p.*,
       (l.price IS NOT NULL AND p.price IS NULL)::INT
       + (l.bedrooms IS NOT NULL AND p.bedrooms IS NULL)::INT
       + (l.listing_date IS NOT NULL AND p.listing_date IS NULL)::INT AS malformed_count
FROM typed p JOIN listings l ON l.property_id = p.property_id

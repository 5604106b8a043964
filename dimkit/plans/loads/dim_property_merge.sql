-- What dim_property_merge returns, in DuckDB's SQL.
-- New versions may get any key, so theirs is null here.
WITH listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
), open_rows AS (
    SELECT * FROM stored_dim_property WHERE is_current = 'Y'
), changed AS (
    SELECT * FROM listings b
    WHERE property_id NOT IN (SELECT property_id FROM open_rows)
       OR EXISTS (SELECT 1 FROM open_rows c
                  WHERE c.property_id = b.property_id
                    AND (c.broker_id <> b.broker_id
                       OR c.property_type <> b.property_type
                       OR c.bedrooms <> b.bedrooms
                       OR c.city <> b.city
                       OR c.price <> b.price))
), stored AS (
    SELECT *, is_current = 'Y' AND property_id IN (SELECT property_id FROM changed) AS closing
    FROM stored_dim_property
)
SELECT property_key, property_id, broker_id, property_type, bedrooms, city, price, listing_date, start_date,
       if(closing, DATE '2025-09-15', end_date) AS end_date, if(closing, 'N', is_current) AS is_current
FROM stored
UNION ALL
SELECT NULL, property_id, broker_id, property_type, bedrooms, city, price, listing_date,
       DATE '2025-09-15', DATE '9999-12-31', 'Y'
FROM changed

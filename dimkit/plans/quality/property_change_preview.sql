-- What property_change_preview returns, in DuckDB's SQL.
WITH listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
)
SELECT l.property_id, p.property_key,
       CASE WHEN p.property_key IS NULL THEN 'new'
            WHEN l.bedrooms <> p.bedrooms
              OR l.broker_id <> p.broker_id
              OR l.city <> p.city
              OR l.price <> p.price
              OR l.property_type <> p.property_type THEN 'changed'
            WHEN (l.bedrooms IS NULL) <> (p.bedrooms IS NULL)
              OR (l.broker_id IS NULL) <> (p.broker_id IS NULL)
              OR (l.city IS NULL) <> (p.city IS NULL)
              OR (l.price IS NULL) <> (p.price IS NULL)
              OR (l.property_type IS NULL) <> (p.property_type IS NULL) THEN 'null_only'
            WHEN l.listing_date IS DISTINCT FROM p.listing_date THEN 'listing_date_only'
            ELSE 'unchanged' END AS change_type,
       if(p.property_key IS NULL, '', concat_ws(',',
           CASE WHEN l.bedrooms IS DISTINCT FROM p.bedrooms THEN 'bedrooms' END,
           CASE WHEN l.broker_id IS DISTINCT FROM p.broker_id THEN 'broker_id' END,
           CASE WHEN l.city IS DISTINCT FROM p.city THEN 'city' END,
           CASE WHEN l.price IS DISTINCT FROM p.price THEN 'price' END,
           CASE WHEN l.property_type IS DISTINCT FROM p.property_type THEN 'property_type' END)) AS changed_columns,
       p.price AS old_price, l.price AS new_price
FROM listings l LEFT JOIN current_property p ON p.property_id = l.property_id

-- What dim_property_backfill returns, in DuckDB's SQL.
-- New versions may get any key, so theirs is null here.
WITH listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, propertyid ORDER BY load_date DESC, row_id DESC) = 1
), openings AS (
    SELECT *, [broker_id, property_type, bedrooms, city, price] AS state FROM listings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY property_id ORDER BY load_date)
)
SELECT NULL::BIGINT AS property_key, property_id, broker_id, property_type, bedrooms, city, price, listing_date,
       load_date AS start_date,
       coalesce(lead(load_date) OVER history, DATE '9999-12-31') AS end_date,
       if(lead(load_date) OVER history IS NULL, 'Y', 'N') AS is_current
FROM openings
WINDOW history AS (PARTITION BY property_id ORDER BY load_date)

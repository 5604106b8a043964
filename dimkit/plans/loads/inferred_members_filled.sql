-- What inferred_members_filled returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, property_id
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), listings AS (
    SELECT propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type, bedrooms, city, price,
           listingdate AS listing_date
    FROM raw_listings
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
), placeholders AS (
    SELECT property_id, min(load_date) AS start_date
    FROM transactions
    WHERE property_id NOT IN (SELECT property_id FROM stored_dim_property)
    GROUP BY property_id
    UNION ALL
    SELECT property_id, start_date
    FROM stored_dim_property
    WHERE is_current = 'Y' AND coalesce(broker_id, property_type, bedrooms, city, price, listing_date) IS NULL
)
SELECT l.*, p.start_date
FROM placeholders p JOIN listings l ON l.property_id = p.property_id
WHERE coalesce(broker_id, property_type, bedrooms, city, price, listing_date) IS NOT NULL

-- What keyed_upsert_commits returns, in DuckDB's SQL.
WITH listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, propertyid ORDER BY load_date DESC, row_id DESC) = 1
), compared AS (
    SELECT load_date, [broker_id, property_type, bedrooms, city, price, listing_date] AS state,
           lag(state) OVER (PARTITION BY property_id ORDER BY load_date) AS stored
    FROM listings
), commits AS (
    SELECT load_date,
           count(state) FILTER (stored IS NULL) AS inserted,
           count(stored) FILTER (state IS DISTINCT FROM stored) AS updated,
           count(stored) FILTER (state IS NOT DISTINCT FROM stored) AS unchanged
    FROM (SELECT DISTINCT load_date FROM raw_listings) LEFT JOIN compared USING (load_date)
    GROUP BY load_date
)
SELECT *, sum(inserted) OVER (ORDER BY load_date)::BIGINT AS table_rows FROM commits

-- What warehouse_incremental_run returns, in DuckDB's SQL.
WITH brokers AS (
    SELECT load_date, trim(broker_id, ' ') AS broker_id,
           trim(nullif(broker_name, ''), ' ') AS broker_name, trim(nullif(company_name, ''), ' ') AS company_name
    FROM raw_brokers r
    WHERE r.broker_id <> ''
    QUALIFY row_number() OVER (PARTITION BY trim(r.broker_id, ' ') ORDER BY load_date DESC, row_id DESC) = 1
), listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
), transactions AS (
    SELECT DISTINCT transaction_id FROM raw_transactions WHERE transaction_id <> ''
), broker_changes AS (
    SELECT count(c.broker_id) AS closed
    FROM brokers b LEFT JOIN stored_dim_broker c ON c.broker_id = b.broker_id AND c.is_current = 'Y'
    GROUP BY b.broker_id
    HAVING closed = 0 OR bool_or(c.broker_name <> b.broker_name
                                 OR c.company_name <> b.company_name)
), property_changes AS (
    SELECT count(c.property_id) AS closed
    FROM listings b LEFT JOIN stored_dim_property c ON c.property_id = b.property_id AND c.is_current = 'Y'
    GROUP BY b.property_id
    HAVING closed = 0 OR bool_or(c.broker_id <> b.broker_id
                                 OR c.property_type <> b.property_type
                                 OR c.bedrooms <> b.bedrooms
                                 OR c.city <> b.city
                                 OR c.price <> b.price)
)
SELECT 'curated_brokers' AS table_name, count(*) AS row_count, count(*) AS added_rows, 0::BIGINT AS closed_rows
FROM brokers
UNION ALL SELECT 'curated_properties', count(*), count(*), 0 FROM listings
UNION ALL SELECT 'curated_transactions', count(*), count(*), 0 FROM transactions
UNION ALL
SELECT 'dim_broker', (SELECT count(*) FROM stored_dim_broker) + count(*), count(*), coalesce(sum(closed), 0)::BIGINT
FROM broker_changes
UNION ALL
SELECT 'dim_property', (SELECT count(*) FROM stored_dim_property) + count(*), count(*), coalesce(sum(closed), 0)::BIGINT
FROM property_changes
UNION ALL SELECT 'fact_sales', count(*), 0, 0 FROM stored_fact_sales

-- What warehouse_first_load returns, in DuckDB's SQL.
WITH brokers AS (
    SELECT load_date, trim(nullif(broker_id, ''), ' ') AS broker_id,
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
    SELECT load_date, transaction_id, nullif(property_id, '') AS property_id,
           nullif(saleprice, '') AS sale_price, nullif(saledate, '') AS sale_date, nullif(taxamount, '') AS tax_amount
    FROM raw_transactions
    WHERE transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT t.transaction_id, p.property_id, b.broker_id, t.sale_date, t.sale_price, t.tax_amount,
       TIMESTAMP '2025-09-15' AS updated_date
FROM transactions t
LEFT JOIN listings p ON p.property_id = t.property_id
LEFT JOIN brokers b ON b.broker_id = p.broker_id

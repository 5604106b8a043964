-- What warehouse_delivery_replay returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), listed AS (
    SELECT t.*, l.propertyid, l.brokerid
    FROM transactions t LEFT JOIN raw_listings l ON l.propertyid = t.property_id AND l.load_date <= t.load_date
    QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY l.load_date DESC, l.row_id DESC) = 1
), brokers AS (
    SELECT trim(broker_id, ' ') AS broker_id, min(load_date) AS known_since FROM raw_brokers GROUP BY 1
)
SELECT t.transaction_id, t.propertyid AS property_id, b.broker_id, t.sale_date, t.sale_price, t.tax_amount,
       t.load_date::TIMESTAMP AS updated_date
FROM listed t LEFT JOIN brokers b ON b.broker_id = t.brokerid AND b.known_since <= t.load_date

-- What fact_lookup_status returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), current_broker AS (
    SELECT * FROM stored_dim_broker
    WHERE is_current = 'Y'
    QUALIFY broker_key = max(broker_key) OVER (PARTITION BY broker_id)
)
SELECT t.transaction_id, t.property_id AS source_property_id, p.property_id,
       p.broker_id AS source_broker_id, b.broker_id,
       CASE WHEN t.property_id IS NULL THEN 'no_property_id'
            WHEN p.property_id IS NULL THEN 'unknown_property'
            WHEN p.broker_id IS NULL THEN 'no_broker_id'
            WHEN b.broker_id IS NULL THEN 'unknown_broker'
            ELSE 'matched' END AS lookup_status
FROM transactions t
LEFT JOIN current_property p ON p.property_id = t.property_id
LEFT JOIN current_broker b ON b.broker_id = p.broker_id

-- What curate_transactions returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, nullif(property_id, '') AS property_id,
           nullif(saleprice, '') AS sale_price, nullif(saledate, '') AS sale_date, nullif(taxamount, '') AS tax_amount
    FROM raw_transactions
    WHERE transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT * EXCLUDE (load_date), TIMESTAMP '2025-09-15' AS updated_date FROM transactions

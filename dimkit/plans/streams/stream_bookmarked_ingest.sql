-- What stream_bookmarked_ingest returns, in DuckDB's SQL.
SELECT load_date, transaction_id, nullif(property_id, '') AS property_id,
       nullif(saleprice, '') AS sale_price, nullif(saledate, '') AS sale_date, nullif(taxamount, '') AS tax_amount
FROM raw_transactions
WHERE transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY load_date, transaction_id ORDER BY load_date DESC, row_id DESC) = 1

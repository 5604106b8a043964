-- What stream_dedup_transactions returns, in DuckDB's SQL.
SELECT DISTINCT transaction_id, property_id, saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
FROM raw_transactions
WHERE transaction_id IS NOT NULL

-- What duplicate_key_conflicts returns, in DuckDB's SQL.
SELECT transaction_id, count(DISTINCT row_id) AS record_count,
       count(DISTINCT [property_id, saledate, saleprice, taxamount]) AS variant_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [property_id]) > 1 THEN 'property_id' END,
           CASE WHEN count(DISTINCT [saledate]) > 1 THEN 'saledate' END,
           CASE WHEN count(DISTINCT [saleprice]) > 1 THEN 'saleprice' END,
           CASE WHEN count(DISTINCT [taxamount]) > 1 THEN 'taxamount' END) AS conflicting_columns,
       min(load_date) AS first_load, max(load_date) AS last_load
FROM raw_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING variant_count > 1

-- What transaction_quarantine returns, in DuckDB's SQL.
WITH records AS (
    SELECT DISTINCT row_id, load_date, transaction_id, property_id,
           try_cast(regexp_extract(replace(saleprice, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS price,
           try_strptime(regexp_extract(saledate, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sold_on,
           try_cast(regexp_extract(replace(taxamount, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS tax
    FROM raw_transactions
)
SELECT row_id, load_date, transaction_id,
       concat_ws(',',
           CASE WHEN transaction_id IS NULL OR trim(transaction_id, ' ') = '' THEN 'missing_id' END,
           CASE WHEN property_id IS NULL OR trim(property_id, ' ') = '' THEN 'missing_property' END,
           CASE WHEN coalesce(price, 0) = 0 THEN 'bad_price' END,
           CASE WHEN sold_on IS NULL THEN 'bad_date' END,
           CASE WHEN sold_on > load_date THEN 'future_date' END,
           CASE WHEN tax IS NULL THEN 'bad_tax' END,
           CASE WHEN tax <> price // 20 THEN 'tax_mismatch' END) AS reasons
FROM records
WHERE reasons <> ''

-- What typed_transactions returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), typed AS (
    SELECT load_date, transaction_id, property_id,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(tax_amount, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS tax_amount
    FROM transactions
)
SELECT p.* EXCLUDE (load_date),
       (t.sale_price IS NOT NULL AND p.sale_price IS NULL)::INT
       + (t.sale_date IS NOT NULL AND p.sale_date IS NULL)::INT
       + (t.tax_amount IS NOT NULL AND p.tax_amount IS NULL)::INT AS malformed_count
FROM typed p JOIN transactions t ON t.transaction_id = p.transaction_id

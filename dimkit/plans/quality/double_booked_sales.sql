-- What double_booked_sales returns, in DuckDB's SQL.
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
SELECT transaction_id, min(transaction_id) OVER deal AS original_id, property_id, sale_date, sale_price,
       count(*) OVER deal AS group_size
FROM typed
WHERE property_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price > 0
WINDOW deal AS (PARTITION BY property_id, sale_date, sale_price)
QUALIFY transaction_id <> original_id

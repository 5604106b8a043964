-- What fact_feed_reconciliation returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT coalesce(f.transaction_id, t.transaction_id) AS transaction_id,
       CASE WHEN f.transaction_id IS NULL THEN 'only_feed'
            WHEN t.transaction_id IS NULL THEN 'only_fact'
            WHEN f.sale_date IS NOT DISTINCT FROM t.sale_date
             AND f.sale_price IS NOT DISTINCT FROM t.sale_price
             AND f.tax_amount IS NOT DISTINCT FROM t.tax_amount THEN 'same'
            ELSE 'differs' END AS match_status,
       try_cast(regexp_extract(replace(f.sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS fact_price,
       try_cast(regexp_extract(replace(t.sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS feed_price,
       feed_price - fact_price AS price_delta
FROM stored_fact_sales f FULL JOIN transactions t ON t.transaction_id = f.transaction_id

-- What inferred_property_members returns, in DuckDB's SQL.
-- New versions may get any key, so theirs is null here.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT NULL::BIGINT AS property_key, property_id, min(load_date) AS start_date,
       DATE '9999-12-31' AS end_date, 'Y' AS is_current, count(*) AS waiting_sales
FROM transactions
WHERE property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM stored_dim_property)
GROUP BY property_id

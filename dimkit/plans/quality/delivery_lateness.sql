-- What delivery_lateness returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), arrivals AS (
    SELECT load_date, try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sold_on,
           row_number() OVER (PARTITION BY transaction_id ORDER BY load_date) = 1 AS is_first
    FROM transactions
)
SELECT load_date, strftime(sold_on, '%Y-%m') AS sale_month,
       count(*) FILTER (is_first) AS first_arrivals, count(*) FILTER (NOT is_first) AS repeats,
       avg(load_date - sold_on) AS avg_lag_days, max(load_date - sold_on)::INT AS max_lag_days
FROM arrivals
WHERE sold_on IS NOT NULL
GROUP BY 1, 2

-- What repeat_sale_gains returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
)
SELECT transaction_id, property_id, sale_date, sale_price, lag(transaction_id) OVER history AS previous_id,
       (sale_date - lag(sale_date) OVER history)::INT AS days_between,
       sale_price - lag(sale_price) OVER history AS price_change,
       sale_price / lag(sale_price) OVER history AS price_ratio
FROM sales
WHERE property_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price > 0
WINDOW history AS (PARTITION BY property_id ORDER BY sale_date, transaction_id)
QUALIFY previous_id IS NOT NULL

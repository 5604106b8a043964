-- What fact_publish_by_month returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price,
           try_cast(regexp_extract(replace(tax_amount, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS tax_amount
    FROM stored_fact_sales
)
SELECT *, coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month FROM sales

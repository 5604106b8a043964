-- What sale_to_asking_ratio returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), dated AS (
    SELECT s.*, v.city, try_cast(regexp_extract(replace(v.price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS asking
    FROM sales s
    JOIN stored_dim_property v
      ON v.property_id = s.property_id AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY v.property_key DESC) = 1
)
SELECT city, strftime(sale_date, '%Y-%m') AS sale_month, count(*) AS sale_count,
       avg(sale_price / asking) AS avg_ratio, count(*) FILTER (sale_price > asking) AS above_asking
FROM dated
WHERE sale_price > 0 AND asking > 0
GROUP BY 1, 2

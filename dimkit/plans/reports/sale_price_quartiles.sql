-- What sale_price_quartiles returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
)
SELECT city, property_type, bedrooms, count(*) AS sale_count, quantile_cont(sale_price, 0.25) AS price_p25,
       quantile_cont(sale_price, 0.5) AS price_median, quantile_cont(sale_price, 0.75) AS price_p75
FROM sales JOIN current_property USING (property_id)
WHERE sale_price > 0
GROUP BY city, property_type, bedrooms

-- What sale_price_outliers returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), priced AS (
    SELECT transaction_id, city, property_type, sale_price
    FROM sales JOIN current_property USING (property_id)
    WHERE sale_price IS NOT NULL
), medians AS (
    SELECT city, property_type, list(sale_price ORDER BY sale_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY city, property_type
    HAVING count(*) >= 10
)
SELECT priced.*, median_price, if(sale_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (city, property_type)
WHERE sale_price > 4 * median_price OR sale_price < median_price / 4

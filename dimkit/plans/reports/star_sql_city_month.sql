-- What star_sql_city_month returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price,
           try_cast(regexp_extract(replace(tax_amount, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS tax_amount
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), current_broker AS (
    SELECT * FROM stored_dim_broker
    WHERE is_current = 'Y'
    QUALIFY broker_key = max(broker_key) OVER (PARTITION BY broker_id)
)
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month, city, property_type, count(*) AS sale_count,
       coalesce(sum(sale_price), 0)::BIGINT AS revenue, coalesce(sum(tax_amount), 0)::BIGINT AS tax_total,
       avg(sale_price) AS avg_price, count(DISTINCT company_name) AS company_count
FROM sales s
LEFT JOIN current_property p ON p.property_id = s.property_id
LEFT JOIN current_broker b ON b.broker_id = s.broker_id
GROUP BY 1, 2, 3

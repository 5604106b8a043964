-- What listing_time_to_sale returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), listings AS (
    SELECT property_id, city,
           try_strptime(regexp_extract(listing_date, '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y')::DATE AS listing_date
    FROM current_property
)
SELECT l.property_id, city, listing_date, min(sale_date) AS first_sale_date, first_sale_date IS NOT NULL AS sold,
       (coalesce(first_sale_date, DATE '2024-12-31') - listing_date)::INT AS days_on_market
FROM listings l
LEFT JOIN sales s ON s.property_id = l.property_id AND sale_date BETWEEN listing_date AND DATE '2024-12-31'
WHERE listing_date <= DATE '2024-12-31'
GROUP BY 1, 2, 3

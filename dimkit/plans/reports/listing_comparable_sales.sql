-- What listing_comparable_sales returns, in DuckDB's SQL.
WITH listings AS (
    SELECT property_id, city, property_type, bedrooms,
           try_strptime(regexp_extract(listing_date, '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y')::DATE AS listing_date,
           nullif(try_cast(regexp_extract(replace(price, ',', ''), '^[0-9]{1,12}$') AS BIGINT), 0) AS asking_price
    FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), sales AS (
    SELECT transaction_id, property_id, city, property_type, bedrooms,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales JOIN listings USING (property_id)
), taken AS (
    SELECT l.property_id, transaction_id, sale_price,
           row_number() OVER (PARTITION BY l.property_id ORDER BY sale_date DESC, transaction_id) AS place
    FROM listings l JOIN sales s USING (city, property_type, bedrooms)
    WHERE s.property_id <> l.property_id AND sale_price > 0 AND listing_date - sale_date BETWEEN 1 AND 180
    QUALIFY place <= 5
)
SELECT property_id, count(place)::INT AS comparable_count, arg_min(transaction_id, place) AS latest_transaction_id,
       median(sale_price)::DOUBLE AS median_price, asking_price, asking_price / median_price AS asking_ratio
FROM listings LEFT JOIN taken USING (property_id)
GROUP BY property_id, asking_price

-- What listing_lifecycle returns, in DuckDB's SQL.
WITH sales AS (
    SELECT property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), versions AS (
    SELECT property_id, start_date, property_key,
           try_cast(regexp_extract(replace(price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS asking,
           lag(asking IGNORE NULLS) OVER (PARTITION BY property_id ORDER BY start_date, property_key) AS previous
    FROM stored_dim_property
), listings AS (
    SELECT property_id, min(start_date) AS first_seen, count(*) AS version_count,
           any_value(asking ORDER BY start_date, property_key) AS first_price,
           any_value(asking ORDER BY start_date DESC, property_key DESC) AS latest_price,
           count(*) FILTER (asking < previous) AS price_cuts, count(*) FILTER (asking > previous) AS price_rises
    FROM versions
    GROUP BY property_id
)
SELECT l.*, count(s.property_id) AS sale_count, min(sale_date) AS first_sold, max(sale_date) AS last_sold
FROM listings l LEFT JOIN sales s ON s.property_id = l.property_id
GROUP BY ALL

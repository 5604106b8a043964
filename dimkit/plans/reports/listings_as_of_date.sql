-- What listings_as_of_date returns, in DuckDB's SQL.
WITH property_versions AS (
    SELECT * FROM stored_dim_property
    WHERE start_date <= DATE '2024-06-30' AND DATE '2024-06-30' < end_date
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), broker_versions AS (
    SELECT * FROM stored_dim_broker
    WHERE start_date <= DATE '2024-06-30' AND DATE '2024-06-30' < end_date
    QUALIFY broker_key = max(broker_key) OVER (PARTITION BY broker_id)
)
SELECT property_id, property_key, p.broker_id, property_type, bedrooms, city, price,
       broker_key, broker_name, company_name
FROM property_versions p LEFT JOIN broker_versions b ON b.broker_id = p.broker_id

-- What fact_as_of_keys returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date
    FROM stored_fact_sales
), listed AS (
    SELECT s.*, v.property_key, v.broker_id
    FROM sales s
    LEFT JOIN stored_dim_property v
      ON v.property_id = s.property_id AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY v.property_key DESC) = 1
), brokered AS (
    SELECT s.*, v.broker_key, v.company_name
    FROM listed s
    LEFT JOIN stored_dim_broker v
      ON v.broker_id = s.broker_id AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY v.broker_key DESC) = 1
)
SELECT * EXCLUDE (broker_id) FROM brokered

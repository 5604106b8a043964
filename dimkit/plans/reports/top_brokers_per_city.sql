-- What top_brokers_per_city returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), revenues AS (
    SELECT city, year(sale_date)::INT AS sale_year, s.broker_id, sum(sale_price)::BIGINT AS revenue,
           count(*) AS sale_count
    FROM sales s JOIN current_property p ON p.property_id = s.property_id
    WHERE s.broker_id IS NOT NULL AND sale_date IS NOT NULL AND sale_price IS NOT NULL AND city IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT city, sale_year,
       row_number() OVER (PARTITION BY city, sale_year ORDER BY revenue DESC, broker_id)::INT AS broker_rank,
       broker_id, revenue, sale_count
FROM revenues
QUALIFY broker_rank <= 3

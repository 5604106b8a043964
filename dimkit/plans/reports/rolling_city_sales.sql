-- What rolling_city_sales returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), days AS (
    SELECT city, sale_date, count(*) AS sale_count, coalesce(sum(sale_price), 0)::BIGINT AS revenue
    FROM sales JOIN current_property USING (property_id)
    WHERE city IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY city, sale_date
)
SELECT d.city, d.sale_date, d.sale_count, d.revenue,
       sum(e.sale_count) FILTER (d.sale_date - e.sale_date < 30)::BIGINT AS sale_count_30d,
       sum(e.revenue) FILTER (d.sale_date - e.sale_date < 30)::BIGINT AS revenue_30d,
       sum(e.revenue) FILTER (year(d.sale_date) = year(e.sale_date))::BIGINT AS revenue_ytd
FROM days d JOIN days e ON e.city = d.city AND e.sale_date <= d.sale_date
GROUP BY 1, 2, 3, 4

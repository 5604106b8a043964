-- What company_broker_rollup returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), current_broker AS (
    SELECT * FROM stored_dim_broker
    WHERE is_current = 'Y'
    QUALIFY broker_key = max(broker_key) OVER (PARTITION BY broker_id)
)
SELECT CASE grouping(company_name, s.broker_id) WHEN 0 THEN 'broker' WHEN 1 THEN 'company' ELSE 'total' END AS grain,
       company_name, s.broker_id, count(*) AS sale_count, count(DISTINCT property_id) AS property_count,
       coalesce(sum(sale_price), 0)::BIGINT AS revenue
FROM sales s LEFT JOIN current_broker b ON b.broker_id = s.broker_id
GROUP BY ROLLUP (company_name, s.broker_id)

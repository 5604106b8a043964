-- What broker_attribution_drift returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), dated AS (
    SELECT s.*, v.broker_id AS past
    FROM sales s
    JOIN stored_dim_property v
      ON v.property_id = s.property_id AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY v.property_key DESC) = 1
), attributed AS (
    SELECT sale_price, past, p.broker_id AS present
    FROM dated JOIN current_property p USING (property_id)
    WHERE sale_price IS NOT NULL AND past IS NOT NULL AND p.broker_id IS NOT NULL
), as_present AS (
    SELECT present AS broker_id, sum(sale_price) AS revenue, count(*) FILTER (past <> present) AS moved
    FROM attributed GROUP BY 1
), as_past AS (
    SELECT past AS broker_id, sum(sale_price) AS revenue, count(*) FILTER (past <> present) AS moved
    FROM attributed GROUP BY 1
)
SELECT broker_id, coalesce(n.revenue, 0)::BIGINT AS revenue_present, coalesce(o.revenue, 0)::BIGINT AS revenue_past,
       coalesce(n.moved, 0) AS sales_gained, coalesce(o.moved, 0) AS sales_lost
FROM as_present n FULL JOIN as_past o USING (broker_id)

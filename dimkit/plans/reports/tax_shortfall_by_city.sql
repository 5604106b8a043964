-- What tax_shortfall_by_city returns, in DuckDB's SQL.
WITH sales AS (
    SELECT property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price,
           try_cast(regexp_extract(replace(tax_amount, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS tax_amount
    FROM stored_fact_sales
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), taxed AS (
    SELECT city, sale_date, sale_price // 20 AS due, coalesce(tax_amount, 0) AS recorded
    FROM sales s JOIN current_property p ON p.property_id = s.property_id
    WHERE sale_price IS NOT NULL
)
SELECT city, coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month, count(*) AS sale_count,
       count(*) FILTER (due <> recorded) AS mistaxed_sales, sum(due)::BIGINT AS tax_due,
       coalesce(sum(due - recorded) FILTER (due > recorded), 0)::BIGINT AS shortfall,
       coalesce(sum(recorded - due) FILTER (due < recorded), 0)::BIGINT AS excess
FROM taxed
GROUP BY 1, 2

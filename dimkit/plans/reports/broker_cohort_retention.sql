-- What broker_cohort_retention returns, in DuckDB's SQL.
WITH sales AS (
    SELECT property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), careers AS (
    SELECT *, min(sale_date) OVER (PARTITION BY broker_id) AS debut
    FROM sales
    WHERE broker_id IS NOT NULL AND sale_date IS NOT NULL
), activity AS (
    SELECT strftime(debut, '%Y-%m') AS cohort_month, date_diff('month', debut, sale_date)::INT AS months_later,
           count(DISTINCT broker_id) AS active_brokers, coalesce(sum(sale_price), 0)::BIGINT AS revenue
    FROM careers
    GROUP BY 1, 2
)
SELECT later.*, later.active_brokers / cohort.active_brokers AS retention
FROM activity later JOIN activity cohort ON cohort.cohort_month = later.cohort_month AND cohort.months_later = 0

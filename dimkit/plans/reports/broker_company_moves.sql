-- What broker_company_moves returns, in DuckDB's SQL.
WITH stays AS (
    SELECT * FROM stored_dim_broker
    WHERE company_name IS NOT NULL
    QUALIFY company_name
        IS DISTINCT FROM lag(company_name) OVER (PARTITION BY broker_id ORDER BY start_date, broker_key)
), moves AS (
    SELECT broker_id, company_name AS from_company, lead(company_name) OVER career AS to_company,
           lead(start_date) OVER career - start_date AS stay_days
    FROM stays
    WINDOW career AS (PARTITION BY broker_id ORDER BY start_date, broker_key)
)
SELECT from_company, to_company, count(*) AS move_count, count(DISTINCT broker_id) AS broker_count,
       avg(stay_days) AS avg_stay_days
FROM moves
WHERE to_company IS NOT NULL
GROUP BY from_company, to_company

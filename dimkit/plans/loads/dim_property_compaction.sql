-- What dim_property_compaction returns, in DuckDB's SQL.
WITH linked AS (
    SELECT *, [broker_id, property_type, bedrooms, city, price] AS state,
           lag(end_date) OVER history = start_date AND lag(state) OVER history IS NOT DISTINCT FROM state AS continues
    FROM stored_dim_property
    WHERE end_date > start_date
    WINDOW history AS (PARTITION BY property_id ORDER BY start_date, property_key)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY property_id ORDER BY start_date, property_key) AS run
    FROM linked
), runs AS (
    SELECT arg_min(property_key, start_date) AS property_key, arg_max(end_date, start_date) AS end_date,
           arg_max(is_current, start_date) AS is_current, count(*) AS version_count
    FROM numbered
    GROUP BY property_id, run
)
SELECT v.* REPLACE (r.end_date AS end_date, r.is_current AS is_current), r.version_count
FROM runs r JOIN stored_dim_property v ON v.property_key = r.property_key

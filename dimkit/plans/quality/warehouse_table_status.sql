-- What warehouse_table_status returns, in DuckDB's SQL.
SELECT 'stored_dim_broker' AS table_name, count(*) AS row_count, count(DISTINCT broker_id) AS distinct_ids,
       count(*) FILTER (is_current = 'Y') AS current_rows, coalesce(max(broker_key), 0) AS max_key,
       max(start_date) AS last_change
FROM stored_dim_broker
UNION ALL
SELECT 'stored_dim_property', count(*), count(DISTINCT property_id),
       count(*) FILTER (is_current = 'Y'), coalesce(max(property_key), 0), max(start_date)
FROM stored_dim_property
UNION ALL
SELECT 'stored_fact_sales', count(*), count(DISTINCT transaction_id), NULL, NULL, max(updated_date)::DATE
FROM stored_fact_sales

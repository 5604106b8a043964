-- What dim_broker_name_overwrite returns, in DuckDB's SQL.
WITH brokers AS (
    SELECT trim(broker_id, ' ') AS id, trim(broker_name, ' ') AS latest_name
    FROM raw_brokers
    QUALIFY row_number() OVER (PARTITION BY trim(broker_id, ' ') ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT broker_key, broker_id, coalesce(latest_name, v.broker_name) AS broker_name, company_name,
       start_date, end_date, is_current,
       latest_name IS NOT NULL AND latest_name IS DISTINCT FROM v.broker_name AS corrected
FROM stored_dim_broker v LEFT JOIN brokers b ON b.id = v.broker_id

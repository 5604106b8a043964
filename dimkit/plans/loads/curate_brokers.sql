-- What curate_brokers returns, in DuckDB's SQL.
WITH brokers AS (
    SELECT load_date, trim(nullif(broker_id, ''), ' ') AS broker_id,
           trim(nullif(broker_name, ''), ' ') AS broker_name, trim(nullif(company_name, ''), ' ') AS company_name
    FROM raw_brokers r
    WHERE r.broker_id <> ''
    QUALIFY row_number() OVER (PARTITION BY trim(r.broker_id, ' ') ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT broker_id, broker_name, company_name, TIMESTAMP '2025-09-15' AS created_at FROM brokers

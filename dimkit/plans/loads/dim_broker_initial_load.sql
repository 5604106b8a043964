-- What dim_broker_initial_load returns, in DuckDB's SQL.
-- New versions may get any key, so theirs is null here.
WITH brokers AS (
    SELECT load_date, trim(broker_id, ' ') AS broker_id,
           trim(broker_name, ' ') AS broker_name, trim(company_name, ' ') AS company_name
    FROM raw_brokers r
    WHERE r.broker_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(r.broker_id, ' ') ORDER BY load_date DESC, row_id DESC) = 1
)
SELECT NULL::BIGINT AS broker_key, broker_id, broker_name, company_name,
       DATE '2025-09-15' AS start_date, DATE '9999-12-31' AS end_date, 'Y' AS is_current
FROM brokers

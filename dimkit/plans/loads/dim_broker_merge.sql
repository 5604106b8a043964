-- What dim_broker_merge returns, in DuckDB's SQL.
-- New versions may get any key, so theirs is null here.
WITH brokers AS (
    SELECT load_date, trim(broker_id, ' ') AS broker_id,
           trim(broker_name, ' ') AS broker_name, trim(company_name, ' ') AS company_name
    FROM raw_brokers r
    WHERE r.broker_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(r.broker_id, ' ') ORDER BY load_date DESC, row_id DESC) = 1
), open_rows AS (
    SELECT * FROM stored_dim_broker WHERE is_current = 'Y'
), changed AS (
    SELECT * FROM brokers b
    WHERE broker_id NOT IN (SELECT broker_id FROM open_rows)
       OR EXISTS (SELECT 1 FROM open_rows c
                  WHERE c.broker_id = b.broker_id
                    AND (c.broker_name <> b.broker_name
                       OR c.company_name <> b.company_name))
), stored AS (
    SELECT *, is_current = 'Y' AND broker_id IN (SELECT broker_id FROM changed) AS closing
    FROM stored_dim_broker
)
SELECT broker_key, broker_id, broker_name, company_name, start_date,
       if(closing, DATE '2025-09-15', end_date) AS end_date, if(closing, 'N', is_current) AS is_current
FROM stored
UNION ALL
SELECT NULL, broker_id, broker_name, company_name,
       DATE '2025-09-15', DATE '9999-12-31', 'Y'
FROM changed

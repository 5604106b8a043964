-- What dim_broker_retire_missing returns, in DuckDB's SQL.
WITH roster AS (
    SELECT trim(broker_id, ' ') AS broker_id FROM raw_brokers WHERE broker_id IS NOT NULL
), marked AS (
    SELECT *, is_current = 'Y' AND broker_id NOT IN (FROM roster) AND EXISTS (FROM roster) AS retired
    FROM stored_dim_broker
)
SELECT * REPLACE (if(retired, DATE '2025-09-15', end_date) AS end_date, if(retired, 'N', is_current) AS is_current)
FROM marked

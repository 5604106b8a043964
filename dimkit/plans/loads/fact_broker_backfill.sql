-- What fact_broker_backfill returns, in DuckDB's SQL.
WITH current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), current_broker AS (
    SELECT * FROM stored_dim_broker
    WHERE is_current = 'Y'
    QUALIFY broker_key = max(broker_key) OVER (PARTITION BY broker_id)
), looked_up AS (
    SELECT f.*, f.broker_id IS NULL AND b.broker_id IS NOT NULL AS backfilled, b.broker_id AS found
    FROM stored_fact_sales f
    LEFT JOIN current_property p ON p.property_id = f.property_id
    LEFT JOIN current_broker b ON b.broker_id = p.broker_id
)
SELECT * EXCLUDE (found)
         REPLACE (coalesce(broker_id, found) AS broker_id,
                  if(backfilled, TIMESTAMP '2025-09-15', updated_date) AS updated_date)
FROM looked_up

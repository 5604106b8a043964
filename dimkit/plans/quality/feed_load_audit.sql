-- What feed_load_audit returns, in DuckDB's SQL.
WITH keys AS (
    SELECT 'broker' AS feed, load_date, trim(broker_id, ' ') AS id FROM raw_brokers
    UNION ALL SELECT 'listing', load_date, propertyid FROM raw_listings
    UNION ALL SELECT 'transaction', load_date, transaction_id FROM raw_transactions
), dated AS (
    SELECT *, min(load_date) OVER (PARTITION BY feed, id) AS first_load FROM keys
)
SELECT feed, load_date, count(*) AS rows_in, count(*) - count(id) AS null_key_rows,
       count(id) - count(DISTINCT id) AS duplicate_rows, count(DISTINCT id) AS rows_kept,
       count(DISTINCT id) FILTER (load_date = first_load) AS new_keys
FROM dated
GROUP BY feed, load_date

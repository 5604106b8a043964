-- What feed_column_profile returns, in DuckDB's SQL.
WITH names AS (
    SELECT 'raw_brokers' AS table_name,
           unnest(['broker_id', 'broker_name', 'company_name']) AS column_name
    UNION ALL
    SELECT 'raw_listings' AS table_name,
           unnest(['propertyid', 'propertytype', 'price', 'bedrooms', 'brokerid', 'city', 'listingdate']) AS column_name
    UNION ALL
    SELECT 'raw_transactions' AS table_name,
           unnest(['transaction_id', 'property_id', 'saleprice', 'saledate', 'taxamount']) AS column_name
), cells AS (
    SELECT 'raw_brokers' AS table_name, column_name, cell, row_id
    FROM raw_brokers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_date))))
    UNION ALL
    SELECT 'raw_listings' AS table_name, column_name, cell, row_id
    FROM raw_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_date))))
    UNION ALL
    SELECT 'raw_transactions' AS table_name, column_name, cell, row_id
    FROM raw_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_date))))
)
SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name

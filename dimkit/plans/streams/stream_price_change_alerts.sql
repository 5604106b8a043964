-- What stream_price_change_alerts returns, in DuckDB's SQL.
WITH records AS (
    SELECT DISTINCT row_id, propertyid AS property_id, load_date,
           try_cast(regexp_extract(replace(price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS new_price
    FROM raw_listings
)
SELECT row_id, property_id, load_date,
       lag(new_price) OVER (PARTITION BY property_id ORDER BY load_date, row_id) AS old_price, new_price
FROM records
WHERE property_id IS NOT NULL AND new_price > 0
QUALIFY 20 * abs(new_price - old_price) >= old_price

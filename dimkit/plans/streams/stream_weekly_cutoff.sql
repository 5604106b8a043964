-- What stream_weekly_cutoff returns, in DuckDB's SQL.
WITH records AS (
    SELECT DISTINCT row_id, load_date,
           try_strptime(regexp_extract(saledate, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sold_on,
           try_cast(regexp_extract(replace(saleprice, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS price
    FROM raw_transactions
), weekly AS (
    SELECT price, date_trunc('week', sold_on)::DATE AS week_start, load_date - week_start > 42 AS late
    FROM records
    WHERE sold_on <= load_date
)
SELECT week_start, count(*) FILTER (NOT late) AS on_time_records, count(*) FILTER (late) AS late_records,
       coalesce(sum(price) FILTER (NOT late), 0)::BIGINT AS on_time_amount
FROM weekly
GROUP BY week_start

-- What month_end_inventory returns, in DuckDB's SQL.
WITH month_ends AS (
    SELECT last_day(month) AS month_end FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m(month)
), listed AS (
    SELECT month_end, city, try_cast(regexp_extract(replace(price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS asking
    FROM month_ends JOIN stored_dim_property ON start_date <= month_end AND month_end < end_date
    QUALIFY property_key = max(property_key) OVER (PARTITION BY month_end, property_id)
)
SELECT month_end, city, count(*) AS listing_count, count(asking) AS priced_count,
       coalesce(sum(asking), 0)::BIGINT AS asking_total
FROM listed
GROUP BY month_end, city

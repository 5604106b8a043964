-- What city_spellings returns, in DuckDB's SQL.
WITH spellings AS (
    SELECT city, count(*) AS row_count,
           translate(city, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM (SELECT city FROM raw_listings UNION ALL SELECT city FROM stored_dim_property)
    WHERE trim(city, ' ') <> ''
    GROUP BY city
)
SELECT city,
       first_value(city) OVER (
           PARTITION BY trim(regexp_replace(lowered, ' +', ' ', 'g'), ' ') ORDER BY row_count DESC, city
       ) AS standard_city,
       row_count
FROM spellings

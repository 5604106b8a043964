-- What revenue_restatements returns, in DuckDB's SQL.
WITH delivered AS (
    SELECT transaction_id, load_date,
           coalesce(strftime(try_strptime(regexp_extract(saledate, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y'), '%Y-%m'),
                    'unknown') AS sale_month,
           coalesce(try_cast(regexp_extract(replace(saleprice, ',', ''), '^\d{1,12}$') AS BIGINT), 0) AS price
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, load_date ORDER BY row_id DESC) = 1
), bookings AS (
    SELECT *, lag(load_date) OVER sale IS NULL AS is_new, lead(load_date) OVER sale AS replaced_on,
           lag((sale_month, price)) OVER sale IS DISTINCT FROM (sale_month, price) AS comes,
           lead((sale_month, price)) OVER sale <> (sale_month, price) AS goes
    FROM delivered
    WINDOW sale AS (PARTITION BY transaction_id ORDER BY load_date)
), touched AS (
    SELECT sale_month, load_date AS day FROM bookings WHERE comes
    UNION
    SELECT sale_month, replaced_on FROM bookings WHERE goes
), standing AS (
    SELECT *, load_date < day AND coalesce(replaced_on >= day, true) AS counted_before,
           load_date <= day AND coalesce(replaced_on > day, true) AS counted_after,
           is_new AND load_date = day AS arrived
    FROM touched JOIN bookings USING (sale_month)
)
SELECT sale_month, day AS load_date,
       sum(counted_after::INT - counted_before::INT)::BIGINT AS net_sales,
       sum(price * arrived::INT)::BIGINT AS new_revenue,
       sum(price * (counted_after::INT - counted_before::INT - arrived::INT))::BIGINT AS corrected_revenue,
       sum(counted_after::INT)::BIGINT AS sale_count,
       sum(price * counted_after::INT)::BIGINT AS revenue
FROM standing
GROUP BY sale_month, day

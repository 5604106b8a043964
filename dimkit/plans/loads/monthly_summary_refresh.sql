-- What monthly_summary_refresh returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), refreshed AS (
    SELECT sale_date, sale_price
    FROM (SELECT transaction_id, sale_date, sale_price, updated_date, false AS is_incoming FROM stored_fact_sales
          UNION ALL
          SELECT transaction_id, sale_date, sale_price, load_date::TIMESTAMP, true FROM transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_date DESC, is_incoming DESC) = 1
), both_states AS (
    SELECT is_after, try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS price
    FROM (SELECT *, true AS is_after FROM refreshed
          UNION ALL
          SELECT sale_date, sale_price, false FROM stored_fact_sales)
)
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month,
       count(*) FILTER (NOT is_after) AS sales_before,
       count(*) FILTER (is_after) AS sales_after,
       coalesce(sum(price) FILTER (NOT is_after), 0)::BIGINT AS revenue_before,
       coalesce(sum(price) FILTER (is_after), 0)::BIGINT AS revenue_after
FROM both_states
GROUP BY 1

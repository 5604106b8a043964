-- What company_market_share returns, in DuckDB's SQL.
WITH sales AS (
    SELECT transaction_id, property_id, broker_id,
           try_strptime(regexp_extract(sale_date, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sale_date,
           try_cast(regexp_extract(replace(sale_price, ',', ''), '^[0-9]{1,12}$') AS BIGINT) AS sale_price
    FROM stored_fact_sales
), credited AS (
    SELECT s.*, v.company_name
    FROM sales s
    JOIN stored_dim_broker v
      ON v.broker_id = s.broker_id AND v.start_date <= s.sale_date AND s.sale_date < v.end_date
    QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY v.broker_key DESC) = 1
), shares AS (
    SELECT date_trunc('month', sale_date) AS month, company_name, sum(sale_price)::BIGINT AS revenue,
           revenue / sum(revenue) OVER (PARTITION BY month) AS market_share
    FROM credited
    WHERE sale_price > 0 AND company_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT strftime(s.month, '%Y-%m') AS sale_month, s.company_name, s.revenue, s.market_share,
       p.market_share AS previous_share
FROM shares s LEFT JOIN shares p ON p.company_name = s.company_name AND p.month + INTERVAL 1 MONTH = s.month

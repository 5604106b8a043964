-- What fact_change_feed returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), current_broker AS (
    SELECT * FROM stored_dim_broker
    WHERE is_current = 'Y'
    QUALIFY broker_key = max(broker_key) OVER (PARTITION BY broker_id)
), incoming AS (
    SELECT t.transaction_id, p.property_id, b.broker_id, t.sale_date, t.sale_price, t.tax_amount,
           t.load_date::TIMESTAMP AS updated_date
    FROM transactions t
    LEFT JOIN current_property p ON p.property_id = t.property_id
    LEFT JOIN current_broker b ON b.broker_id = p.broker_id
), came AS (
    SELECT i.* FROM incoming i
    ANTI JOIN stored_fact_sales s ON s.transaction_id = i.transaction_id AND s.updated_date > i.updated_date
    EXCEPT
    SELECT * FROM stored_fact_sales
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM stored_fact_sales), 'update_after', 'insert') AS change
FROM came
UNION ALL
SELECT *, 'update_before' FROM stored_fact_sales WHERE transaction_id IN (SELECT transaction_id FROM came)

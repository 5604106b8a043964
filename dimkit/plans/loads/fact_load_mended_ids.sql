-- What fact_load_mended_ids returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT * FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), current_property AS (
    SELECT * FROM stored_dim_property
    WHERE is_current = 'Y'
    QUALIFY property_key = max(property_key) OVER (PARTITION BY property_id)
), spellings AS (
    SELECT property_id,
           translate(trim(property_id, ' ' || chr(9) || chr(160)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM (SELECT property_id FROM transactions UNION SELECT property_id FROM current_property)
), unambiguous AS (
    SELECT folded, min(property_id) AS property_id
    FROM spellings JOIN current_property USING (property_id)
    GROUP BY folded
    HAVING count(*) = 1
)
SELECT t.transaction_id, p.property_id, b.broker_id, t.saledate AS sale_date, t.saleprice AS sale_price,
       t.taxamount AS tax_amount, TIMESTAMP '2025-09-15 00:00:00' AS updated_date
FROM transactions t
LEFT JOIN spellings s ON s.property_id = t.property_id
LEFT JOIN unambiguous u ON u.folded = s.folded
LEFT JOIN current_property p ON p.property_id = coalesce(u.property_id, t.property_id)
LEFT JOIN (SELECT DISTINCT broker_id FROM stored_dim_broker WHERE is_current = 'Y') b ON b.broker_id = p.broker_id

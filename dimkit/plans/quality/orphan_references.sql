-- What orphan_references returns, in DuckDB's SQL.
WITH transactions AS (
    SELECT load_date, transaction_id, property_id,
           saleprice AS sale_price, saledate AS sale_date, taxamount AS tax_amount
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, row_id DESC) = 1
), listings AS (
    SELECT load_date, propertyid AS property_id, brokerid AS broker_id, propertytype AS property_type,
           bedrooms, city, price, listingdate AS listing_date
    FROM raw_listings
    WHERE propertyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propertyid ORDER BY load_date DESC, row_id DESC) = 1
), known AS (
    SELECT 'sale_property' AS relation, propertyid AS id FROM raw_listings
    UNION SELECT 'listing_broker', trim(broker_id, ' ') FROM raw_brokers
), missing AS (
    SELECT relation, id AS missing_id, count(*) AS referring_rows
    FROM (SELECT 'sale_property' AS relation, property_id AS id FROM transactions
          UNION ALL SELECT 'listing_broker', broker_id FROM listings)
    ANTI JOIN known USING (relation, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT m.relation, missing_id, referring_rows, min(k.id) AS likely_id
FROM missing m
LEFT JOIN known k
  ON k.relation = m.relation
 AND translate(trim(k.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(trim(missing_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL

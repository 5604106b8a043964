-- What stream_listing_sale_match returns, in DuckDB's SQL.
SELECT t.row_id AS transaction_row_id, l.row_id AS listing_row_id, t.property_id,
       t.saleprice AS sale_price, l.price AS asking_price, (t.load_date - l.load_date)::INT AS days_apart
FROM (SELECT DISTINCT * FROM raw_transactions) t
JOIN (SELECT DISTINCT * FROM raw_listings) l ON l.propertyid = t.property_id
WHERE abs(t.load_date - l.load_date) <= 31

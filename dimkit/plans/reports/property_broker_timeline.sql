-- What property_broker_timeline returns, in DuckDB's SQL.
SELECT property_key, broker_key, property_id, p.broker_id, company_name,
       greatest(p.start_date, b.start_date) AS valid_from, least(p.end_date, b.end_date) AS valid_to
FROM stored_dim_property p
LEFT JOIN stored_dim_broker b
  ON b.broker_id = p.broker_id AND greatest(p.start_date, b.start_date) < least(p.end_date, b.end_date)
WHERE p.start_date < p.end_date

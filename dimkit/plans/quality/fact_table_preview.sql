-- What fact_table_preview returns, in DuckDB's SQL.
SELECT row_number() OVER (ORDER BY updated_date DESC, transaction_id)::INT AS preview_rank, *
FROM stored_fact_sales
QUALIFY preview_rank <= 20

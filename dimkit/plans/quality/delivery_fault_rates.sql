-- What delivery_fault_rates returns, in DuckDB's SQL.
WITH parsed AS (
    SELECT *, try_cast(regexp_extract(replace(saleprice, ',', ''), '^\d{1,12}$') AS BIGINT) AS price,
           try_cast(regexp_extract(replace(taxamount, ',', ''), '^\d{1,12}$') AS BIGINT) AS tax,
           try_strptime(regexp_extract(saledate, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS sold_on
    FROM raw_transactions
), deliveries AS (
    SELECT load_date, count(*) AS records,
           count(*) FILTER (coalesce(trim(transaction_id, ' '), '') = '') AS missing_id,
           count(*) FILTER (coalesce(trim(property_id, ' '), '') = '') AS missing_property,
           count(*) FILTER (coalesce(price, 0) = 0) AS bad_price,
           count(*) FILTER (sold_on IS NULL) AS bad_date,
           count(*) FILTER (sold_on > load_date) AS future_date,
           count(*) FILTER (tax IS NULL) AS bad_tax,
           count(*) FILTER (tax <> price // 20) AS tax_mismatch
    FROM parsed
    GROUP BY load_date
), faults AS (
    UNPIVOT deliveries ON COLUMNS(* EXCLUDE (load_date, records)) INTO NAME fault VALUE faulty_records
), compared AS (
    SELECT f.load_date, f.fault, f.records, f.faulty_records, f.faulty_records / f.records AS rate,
           sum(e.faulty_records) / sum(e.records) AS earlier_rate,
           (f.faulty_records + sum(e.faulty_records)) / (f.records + sum(e.records)) AS pooled,
           1 / f.records + 1 / sum(e.records) AS scarcity
    FROM faults f LEFT JOIN faults e ON e.fault = f.fault AND e.load_date < f.load_date
    GROUP BY f.load_date, f.fault, f.records, f.faulty_records
)
SELECT * EXCLUDE (pooled, scarcity),
       coalesce(rate - earlier_rate > 4 * sqrt(pooled * (1 - pooled) * scarcity), false) AS alarm
FROM compared

-- What dim_integrity_audit returns, in DuckDB's SQL.
WITH versions AS (
    SELECT 'broker' AS dimension, broker_id AS natural_id, broker_key AS version, start_date, end_date, is_current
    FROM stored_dim_broker
    UNION ALL
    SELECT 'property', property_id, property_key, start_date, end_date, is_current FROM stored_dim_property
), reaches AS (
    SELECT dimension, version,
           max(end_date) OVER (PARTITION BY dimension, natural_id ORDER BY start_date, version
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM versions
    WHERE start_date < end_date
), findings AS (
    SELECT dimension, natural_id, count(*) AS version_count,
           count(*) FILTER (is_current = 'Y') = 0 AS no_current,
           count(*) FILTER (is_current = 'Y') > 1 AS many_current,
           bool_or(is_current NOT IN ('Y', 'N')) AS bad_flag,
           bool_or(is_current = if(end_date = DATE '9999-12-31', 'N', 'Y')) AS flag_mismatch,
           bool_or(end_date < start_date) AS reversed,
           bool_or(start_date < reached) AS overlap,
           bool_or(start_date > reached) AS gap
    FROM versions LEFT JOIN reaches USING (dimension, version)
    GROUP BY dimension, natural_id
)
SELECT dimension, natural_id, violation, version_count
FROM findings
UNPIVOT (holds FOR violation IN (no_current, many_current, bad_flag, flag_mismatch, reversed, overlap, gap))
WHERE holds

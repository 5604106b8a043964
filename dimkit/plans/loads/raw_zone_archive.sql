-- What raw_zone_archive returns, in DuckDB's SQL.
WITH files AS (
    SELECT *,
           -- json_valid lets NaN, Infinity and trailing commas pass.
           regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') AS is_lax,
           json_valid(body) AND NOT is_lax AND regexp_matches(body, '^\s*[\[{]') AS is_document,
           body = '' OR (feed = 'listing' AND NOT is_document) AS unsound,
           first_value(file_id) OVER (PARTITION BY feed, body ORDER BY landed_at, file_id) AS first_id
    FROM landed_files
)
SELECT file_id, feed, file_name,
       CASE WHEN unsound THEN 'rejected' WHEN first_id <> file_id THEN 'duplicate' ELSE 'processed' END AS zone,
       CASE WHEN NOT unsound AND first_id <> file_id THEN first_id END AS duplicate_of,
       strlen(body) AS size_bytes
FROM files

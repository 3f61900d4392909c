"""DuckDB reference query for the column profiles of schemaless exports."""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'

COLUMN_DESCRIPTIONS = rf"""
WITH numbered AS (
    SELECT file_name, export_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM passenger_exports
    )
), split AS (
    SELECT *, [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)
    ] AS fields
    FROM numbered WHERE line <> '' AND regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*')
), headers AS (
    SELECT export_name, file_name, fields AS names FROM split WHERE line_no = 1
), records AS (
    SELECT * FROM split JOIN headers USING (export_name, file_name)
    WHERE line_no > 1 AND len(fields) <= len(names)
), cells AS (
    SELECT export_name, column_name, line_no, fields[list_position(names, column_name)] AS field,
        CASE WHEN field NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN field END AS text,
        CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT DISTINCT export_name, unnest(names) AS column_name FROM headers)
    LEFT JOIN records USING (export_name)
)
SELECT export_name, column_name,
    CASE WHEN count(number) < count(text) THEN 'string'
        WHEN count(whole) = count(text) AND count(text) > 0 THEN 'bigint' ELSE 'double' END AS data_type,
    count(text) AS value_count,
    count(line_no) - count(text) AS missing_count,
    CASE data_type WHEN 'string' THEN count(DISTINCT text)
        WHEN 'bigint' THEN count(DISTINCT whole) ELSE count(DISTINCT number) END AS distinct_count,
    CASE WHEN data_type <> 'string' THEN min(number) END AS min_number,
    CASE WHEN data_type <> 'string' THEN max(number) END AS max_number,
    CASE WHEN data_type <> 'string' THEN avg(number) END AS mean_number
FROM cells GROUP BY export_name, column_name
"""

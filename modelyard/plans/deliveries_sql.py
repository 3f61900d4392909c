"""DuckDB reference queries for the delivery jobs."""

from modelyard.sources.schemas import PASSENGER_COLUMNS, PASSENGER_HEADERS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'
_COLUMNS = ", ".join(PASSENGER_COLUMNS)

CHECKED_LINES = rf"""
WITH numbered AS (
    SELECT file_name, exported_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM passenger_files
    )
), split AS (
    SELECT *,
        regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') AS well_quoted,
        [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)
        ] AS fields
    FROM numbered
), headers AS (
    SELECT file_name, fields AS names FROM split WHERE line_no = 1
), texts AS (
    SELECT *,
        [
            CASE WHEN f NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN f END
            FOR f IN [fields[list_position(names, h)] FOR h IN {list(PASSENGER_HEADERS)}]
        ] AS t
    FROM split JOIN headers USING (file_name)
    WHERE line_no > 1 AND line <> ''
), checked AS (
    SELECT *,
        well_quoted AND len(fields) <= len(names) AND t[1] IS NOT NULL
        AND list_bool_and([
            f IS NULL OR regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL
            FOR f IN [t[1], t[2], t[3], t[7], t[8]]
        ])
        AND list_bool_and([
            f IS NULL OR regexp_full_match(f, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
            FOR f IN [t[6], t[10]]
        ]) AS fits
    FROM texts
), accepted AS (
    SELECT file_name, exported_at, line_no,
        t[1]::BIGINT AS passenger_id, t[2]::BIGINT AS survived, t[3]::BIGINT AS pclass,
        t[4] AS full_name, t[5] AS sex, t[6]::DOUBLE AS age, t[7]::BIGINT AS sibsp,
        t[8]::BIGINT AS parch, t[9] AS ticket, t[10]::DOUBLE AS fare, t[11] AS cabin,
        t[12] AS embarked
    FROM (SELECT * REPLACE (CASE WHEN fits THEN t END AS t) FROM checked WHERE fits)
)
"""

ACCEPTED_LINES = f"{CHECKED_LINES} SELECT * EXCLUDE (exported_at) FROM accepted"

FILE_AUDIT = f"""{CHECKED_LINES}
SELECT file_name,
    coalesce(array_to_string(
        [h FOR h IN {list(PASSENGER_HEADERS)} IF NOT list_contains(headers.names, h)], ','
    ), '') AS missing_columns,
    list_has_all(headers.names, ['Survived', 'Sex']) AS rate_ready,
    count(*) FILTER (fits) AS accepted_lines,
    count(*) FILTER (NOT fits) AS rejected_lines
FROM headers LEFT JOIN checked USING (file_name)
GROUP BY ALL
"""

MERGED_PASSENGERS = f"""{CHECKED_LINES}
SELECT {_COLUMNS}, file_name AS source_file
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY exported_at DESC, file_name DESC, line_no DESC
) = 1
UNION ALL
SELECT {_COLUMNS}, NULL FROM passengers ANTI JOIN accepted USING (passenger_id)
"""

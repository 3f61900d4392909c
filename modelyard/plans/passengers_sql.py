"""DuckDB SQL equivalents of the jobs on the passengers table."""

from modelyard.sources.schemas import PASSENGER_FIELDS

_PASSENGERS_NAN_TO_NULL = """(
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM passengers
)"""

FIRST_AND_LAST_ROWS = """
SELECT *, row_number() OVER (ORDER BY passenger_id) - 1 AS row_no, count(*) OVER () AS row_count
FROM passengers
QUALIFY row_no < 5 OR row_no >= row_count - 5
"""

DATA_DICTIONARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        (SELECT note FROM codebook WHERE book = 'passenger_columns' AND code = {position}) AS note,
        count(*) - count({name}) AS missing_count, count(DISTINCT {name}) AS distinct_count
    FROM {_PASSENGERS_NAN_TO_NULL}
    """ for position, (name, _, data_type) in enumerate(PASSENGER_FIELDS))

FARE_RANKING = f"""
SELECT passenger_id, fare,
    row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) AS sort_no
FROM {_PASSENGERS_NAN_TO_NULL}
"""

VALUE_COUNTS = """
SELECT column_name, column_value, count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) AS sort_no
FROM passengers UNPIVOT (column_value FOR column_name IN (sex, ticket, cabin, embarked))
GROUP BY column_name, column_value
"""

COLUMN_MODES = f"""
SELECT column_name, column_value AS mode_value, coalesce(frequency, 0) AS frequency
FROM (VALUES ('sex'), ('ticket'), ('cabin'), ('embarked')) AS wanted(column_name)
LEFT JOIN (SELECT * FROM ({VALUE_COUNTS}) WHERE sort_no = 1) USING (column_name)
"""

TICKET_CODES = """
SELECT passenger_id, ticket,
    CASE WHEN ticket IS NOT NULL THEN dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1 END
        AS ticket_code
FROM passengers
"""

EXPORTED_PASSENGERS = f"""
SELECT * REPLACE (
    nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
    nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
)
FROM {_PASSENGERS_NAN_TO_NULL}
"""

"""DuckDB SQL equivalents of the passenger preprocessing jobs."""

_PREPROCESSING_TEMPLATE = """
WITH learning AS (
    SELECT * FROM passengers WHERE {learn_from}
), filled AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(age) THEN age
            ELSE (SELECT median(age) FROM learning WHERE isfinite(age)) END AS age,
        CASE WHEN isfinite(fare) THEN fare
            ELSE (SELECT median(fare) FROM learning WHERE isfinite(fare)) END AS fare,
        coalesce(embarked, (
            SELECT embarked FROM learning WHERE embarked IS NOT NULL
            GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
        )) AS embarked
    )
    FROM passengers
), sexes AS (
    SELECT sex, row_number() OVER (ORDER BY sex) - 1 AS sex_code
    FROM learning WHERE sex IS NOT NULL GROUP BY sex
), ports AS (
    SELECT embarked, row_number() OVER (ORDER BY embarked) - 1 AS embarked_code
    FROM learning WHERE embarked IS NOT NULL GROUP BY embarked
)
SELECT passenger_id, survived, pclass, sex_code, age, sibsp, parch,
    CASE WHEN fare > -1 THEN ln(1 + fare) END AS log_fare, embarked_code
FROM filled LEFT JOIN sexes USING (sex) LEFT JOIN ports USING (embarked)
"""

ALL_FEATURES = _PREPROCESSING_TEMPLATE.format(learn_from="true")

UNLABELLED_FEATURES = f"""
SELECT * EXCLUDE (survived)
FROM ({_PREPROCESSING_TEMPLATE.format(learn_from="survived IN (0, 1)")})
WHERE survived IS NULL
"""

"""DuckDB SQL equivalents of the death rate jobs."""

from modelyard.plans.deliveries_sql import CHECKED_LINES

_SEX_LABEL = "CASE sex WHEN 'male' THEN 'Nam' WHEN 'female' THEN 'Nữ' END AS sex_label"
_DEATH_RATE_AGGREGATES = """
    count(*) AS total, count(*) FILTER (survived = 0) AS deaths,
    nullif(count(*) FILTER (survived = 0), 0) / count(*) * 100 AS death_pct
"""

RATES_BY_SEX = f"""{CHECKED_LINES}
SELECT {_SEX_LABEL}, {_DEATH_RATE_AGGREGATES}
FROM accepted
WHERE sex IN ('male', 'female') AND survived IS NOT NULL
GROUP BY sex
QUALIFY count(*) OVER () = 2
"""

FORMATTED_RATES_BY_SEX = (
    f"SELECT *, printf('%.2f%%', death_pct) AS death_text FROM ({RATES_BY_SEX})"
)

MISSING_SEX_GROUPS = f"""{CHECKED_LINES}
SELECT file_name, unnest(['Nam', 'Nữ']) AS sex_label FROM passenger_files
EXCEPT
SELECT file_name, {_SEX_LABEL} FROM accepted WHERE survived IS NOT NULL
"""

RATES_BY_SEGMENT = f"""
SELECT {_SEX_LABEL}, pclass, port AS embarked, {_DEATH_RATE_AGGREGATES}
FROM (
    SELECT *, coalesce(embarked, (
        SELECT embarked FROM passengers WHERE embarked IS NOT NULL
        GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
    )) AS port
    FROM passengers
)
WHERE sex IN ('male', 'female') AND survived IS NOT NULL AND pclass IS NOT NULL AND port IS NOT NULL
GROUP BY sex, pclass, port
"""

RATES_BY_TICKET = f"""
SELECT ticket, {_DEATH_RATE_AGGREGATES}
FROM passengers
WHERE ticket IS NOT NULL AND survived IS NOT NULL
GROUP BY ticket
"""

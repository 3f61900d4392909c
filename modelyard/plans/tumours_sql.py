"""DuckDB SQL queries for tumour feature medians, imputed values and the scatter plot grid."""

_CELLS_CTE = """
WITH cells AS (
    SELECT sample_id, feature_no::INT AS feature_no,
        CASE WHEN isfinite(features[feature_no + 1]) THEN features[feature_no + 1] END AS cell
    FROM (SELECT *, unnest(range(30)) AS feature_no FROM tumours)
), medians AS (
    SELECT feature_no::INT AS feature_no, count(cell) AS value_count, median(cell) AS median_value
    FROM range(30) AS positions(feature_no) LEFT JOIN cells USING (feature_no)
    GROUP BY feature_no
)
"""

FEATURE_MEDIANS = f"""{_CELLS_CTE}
SELECT feature_no, entry_name AS feature_name, value_count, median_value
FROM medians LEFT JOIN codebook ON book = 'tumour_features' AND code = feature_no
"""

FILLED_CELLS = f"""{_CELLS_CTE}
SELECT sample_id, feature_no, median_value AS fill_value
FROM cells JOIN medians USING (feature_no)
WHERE cell IS NULL
"""

SCATTER_GRID = """
WITH points AS (
    SELECT diagnosis, features[1] AS x, features[2] AS y
    FROM tumours
    WHERE diagnosis IS NOT NULL AND isfinite(features[1]) AND isfinite(features[2])
), shares AS (
    SELECT *,
        coalesce((x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0), 0) AS x_share,
        coalesce((y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0), 0) AS y_share
    FROM points
)
SELECT diagnosis,
    least(floor(x_share * 50), 49)::INT AS x_bin, least(floor(y_share * 50), 49)::INT AS y_bin,
    count(*) AS sample_count, avg(x) AS x_mean, avg(y) AS y_mean
FROM shares
GROUP BY ALL
"""

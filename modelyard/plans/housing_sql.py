"""DuckDB reference query for the named district features."""

from modelyard.plans.housing import FEATURE_NAMES

_FEATURE_EXPRS = ", ".join(
    f"features[(SELECT min(code) + 1 FROM names WHERE entry_name = '{name}')] AS {name}"
    for name in FEATURE_NAMES
)
_NAN_TO_NULL_EXPRS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name in (*FEATURE_NAMES, "house_value")
)

NAMED_FEATURES = f"""
WITH names AS (SELECT * FROM codebook WHERE book = 'district_features')
SELECT district_id, {_NAN_TO_NULL_EXPRS} FROM (SELECT *, {_FEATURE_EXPRS} FROM districts)
"""

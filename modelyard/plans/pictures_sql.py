"""DuckDB SQL equivalent of the one-hot image label job."""

ONE_HOT_LABELS = """
SELECT image_id, class_code, [(slot = class_code)::INT FOR slot IN range(class_count)] AS one_hot
FROM (
    SELECT image_id, (dense_rank() OVER (ORDER BY class_name) - 1)::INT AS class_code,
        count(DISTINCT class_name) OVER () AS class_count
    FROM image_arrays
    WHERE class_name IS NOT NULL
)
"""

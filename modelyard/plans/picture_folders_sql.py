"""DuckDB SQL equivalents of the image folder scan and class index jobs."""

LABELLED_FILES = r"""
SELECT folder, file_name,
    split_part(folder, '/', 1) AS set_name, split_part(folder, '/', 2) AS class_name,
    lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS suffix,
    octet_length(file_bytes) AS byte_count
FROM image_files
WHERE regexp_full_match(folder, '(Train|Test)/[^/]+')
    AND suffix IN ('png', 'jpg', 'jpeg', 'bmp', 'ppm', 'tif', 'tiff')
"""

CLASS_INDEX = f"""
SELECT class_name,
    CASE WHEN train_files > 0
        THEN (count(*) FILTER (train_files > 0) OVER (ORDER BY class_name) - 1)::INT
    END AS class_code,
    train_files, test_files, nullif(test_files, 0) / nullif(train_files, 0) AS test_ratio
FROM (
    SELECT class_name,
        count(*) FILTER (set_name = 'Train') AS train_files,
        count(*) FILTER (set_name = 'Test') AS test_files
    FROM ({LABELLED_FILES})
    GROUP BY class_name
)
"""

"""DuckDB SQL equivalents of the model evaluation jobs."""

_CLASS_PREDICTIONS_CTE = """
WITH answers AS (
    SELECT DISTINCT *, list_position(probabilities, list_max(probabilities)) - 1 AS predicted_class
    FROM class_scores
    WHERE list_bool_and([coalesce(isfinite(p), false) FOR p IN probabilities])
), judged AS (
    SELECT *, (true_class = predicted_class)::INT AS hit,
        -ln(least(greatest(probabilities[true_class + 1], 1e-7), 0.9999999)) AS item_loss
    FROM answers
    WHERE true_class >= 0 AND true_class < len(probabilities)
), classes AS (
    SELECT model_id, true_class AS class_code FROM judged
    UNION
    SELECT model_id, predicted_class FROM judged
)
"""

_REGRESSION_PREDICTIONS_CTE = """
WITH estimates AS (
    SELECT DISTINCT * FROM value_scores WHERE isfinite(actual) AND isfinite(predicted)
)
"""

TOP_CLASSES = f"""{_CLASS_PREDICTIONS_CTE}
SELECT score_id, model_id, predicted_class AS class_code, entry_name AS class_name,
    list_max(probabilities) * 100 AS confidence_pct,
    printf('%.2f%%', confidence_pct) AS confidence_text
FROM answers LEFT JOIN codebook ON answers.book = codebook.book AND code = predicted_class
"""

LOSS_AND_ACCURACY = f"""{_CLASS_PREDICTIONS_CTE}
SELECT model_id, count(*) AS item_count, avg(hit) AS accuracy, avg(item_loss) AS loss
FROM judged
GROUP BY ALL
"""

DAILY_LOSS_AND_ACCURACY = f"""{_CLASS_PREDICTIONS_CTE}
SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
    count(*) AS item_count, avg(hit) AS accuracy, avg(item_loss) AS loss
FROM judged
GROUP BY ALL
"""

CONFUSION_CELLS = f"""{_CLASS_PREDICTIONS_CTE}
SELECT model_id, true_class, predicted_class, count(score_id) AS item_count
FROM (SELECT model_id, class_code AS true_class FROM classes)
JOIN (SELECT model_id, class_code AS predicted_class FROM classes) USING (model_id)
LEFT JOIN judged USING (model_id, true_class, predicted_class)
GROUP BY ALL
"""

CLASS_REPORT = f"""{_CLASS_PREDICTIONS_CTE}, shares AS (
    SELECT model_id, class_code,
        coalesce(avg(hit) FILTER (predicted_class = class_code), 0) AS p,
        coalesce(avg(hit) FILTER (true_class = class_code), 0) AS r,
        count(*) FILTER (true_class = class_code) AS n
    FROM classes JOIN judged USING (model_id)
    GROUP BY ALL
), lines AS (
    SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM shares
)
SELECT model_id, class_code::VARCHAR AS report_line,
    p AS precision_score, r AS recall_score, f AS f1_score, n AS support
FROM lines
UNION ALL
SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM lines GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg',
    sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM lines GROUP BY model_id
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, avg(hit), count(*) FROM judged GROUP BY model_id
"""

LEADERBOARD = f"""{_CLASS_PREDICTIONS_CTE}, models AS (
    SELECT book, model_id, count(*) AS item_count, sum(hit) / count(*) AS accuracy
    FROM judged
    GROUP BY ALL
), worst AS (
    SELECT book, model_id, true_class AS code, sum(hit) / count(*) AS worst_recall
    FROM judged
    GROUP BY book, model_id, true_class
    QUALIFY row_number() OVER (PARTITION BY book, model_id ORDER BY worst_recall, true_class) = 1
)
SELECT book, model_id, item_count, accuracy,
    row_number() OVER (
        PARTITION BY book ORDER BY accuracy DESC, item_count DESC, model_id
    ) AS sort_no,
    code AS worst_class, entry_name AS worst_class_name, worst_recall
FROM models JOIN worst USING (book, model_id) LEFT JOIN codebook USING (book, code)
"""

REGRESSION_ERRORS = f"""{_REGRESSION_PREDICTIONS_CTE}
SELECT model_id, count(*) AS item_count, avg((actual - predicted) ** 2) AS mse,
    CASE WHEN item_count = 1 THEN NULL
        WHEN min(actual) = max(actual) THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(actual)
    END AS r2
FROM estimates
GROUP BY model_id
"""

PREDICTED_VS_ACTUAL_GRID = f"""{_REGRESSION_PREDICTIONS_CTE}, shares AS (
    SELECT model_id,
        (actual - min(actual) OVER model)
            / nullif(max(actual) OVER model - min(actual) OVER model, 0) AS x,
        (predicted - min(predicted) OVER model)
            / nullif(max(predicted) OVER model - min(predicted) OVER model, 0) AS y
    FROM estimates
    WINDOW model AS (PARTITION BY model_id)
)
SELECT model_id,
    least(floor(coalesce(x, 0) * 50), 49)::INT AS actual_bin,
    least(floor(coalesce(y, 0) * 50), 49)::INT AS predicted_bin,
    count(*) AS item_count
FROM shares
GROUP BY ALL
"""

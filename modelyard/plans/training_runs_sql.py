"""DuckDB SQL queries for learning curves, early stopping, learning rates and run ranking."""

_HISTORY_CTE = """
WITH RECURSIVE history AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
    FROM (
        SELECT * FROM epoch_logs
        QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
    )
)
"""

LEARNING_CURVES = f"""{_HISTORY_CTE}
SELECT * REPLACE (CASE WHEN isfinite(metric_value) THEN metric_value END AS metric_value)
FROM (
    SELECT run_id, epoch,
        unnest(['loss', 'accuracy', 'loss', 'accuracy']) AS metric,
        unnest(['training', 'training', 'validation', 'validation']) AS subset,
        unnest([loss, accuracy, val_loss, val_accuracy]) AS metric_value
    FROM history
)
"""

EARLY_STOPS = f"""{_HISTORY_CTE}, flagged AS (
    SELECT *,
        isfinite(val_loss) AND val_loss < coalesce(min(val_loss) FILTER (isfinite(val_loss)) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 'Infinity') AS improves
    FROM history
    WHERE val_loss IS NOT NULL
), stops AS (
    SELECT run_id, min(epoch) AS stop_epoch
    FROM (
        SELECT * FROM flagged
        QUALIFY count(*) FILTER (NOT improves) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS 4 PRECEDING
        ) = 5
    )
    GROUP BY run_id
), bests AS (
    SELECT run_id, max(epoch) AS best_epoch, min(val_loss) AS best_val_loss
    FROM flagged LEFT JOIN stops USING (run_id)
    WHERE improves AND (stop_epoch IS NULL OR epoch < stop_epoch)
    GROUP BY run_id
)
SELECT *
FROM (SELECT DISTINCT run_id FROM history)
LEFT JOIN stops USING (run_id)
LEFT JOIN bests USING (run_id)
"""

PLATEAU_LEARNING_RATES = f"""{_HISTORY_CTE}, walk AS (
    SELECT DISTINCT run_id, 0::BIGINT AS step, NULL::INT AS epoch,
        'Infinity'::DOUBLE AS best, 0 AS misses, 1e-3 AS rate
    FROM history
    UNION ALL
    SELECT run_id, step, epoch,
        CASE WHEN improves THEN val_loss ELSE best END,
        CASE WHEN improves THEN 0 WHEN NOT improves THEN (misses + 1) % 3 ELSE misses END,
        CASE WHEN NOT improves AND misses = 2 THEN greatest(2e-1 * rate, 1e-6) ELSE rate END
    FROM (
        SELECT history.*, best, misses, rate,
            isfinite(val_loss) AND val_loss < best - 1e-4 AS improves
        FROM walk JOIN history ON history.run_id = walk.run_id AND history.step = walk.step + 1
    )
)
SELECT run_id, epoch, rate AS next_rate FROM walk WHERE step > 0
"""

RUN_RANKING = f"""{_HISTORY_CTE}
SELECT run_id, best_epoch, best_val_loss,
    max(val_accuracy) FILTER (epoch = best_epoch AND isfinite(val_accuracy)) AS best_val_accuracy,
    count(*) FILTER (epoch > stop_epoch) AS saved_epochs,
    min(next_rate) FILTER (stop_epoch IS NULL OR epoch <= stop_epoch) AS final_rate,
    row_number() OVER (ORDER BY best_val_loss, run_id) AS sort_no
FROM ({EARLY_STOPS})
JOIN history USING (run_id)
JOIN ({PLATEAU_LEARNING_RATES}) USING (run_id, epoch)
WHERE best_epoch IS NOT NULL
GROUP BY run_id, best_epoch, best_val_loss
"""

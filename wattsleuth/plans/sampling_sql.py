"""DuckDB reference SQL for the queries in `sampling`, excluding the random split."""

from wattsleuth.plans.inputs_sql import READINGS, TRAINING_MONTHS_FILTER

STRATIFIED_FOLDS = """
WITH classes AS (
    SELECT row_no, coalesce(inspected, 0) AS class,
           min(row_no) OVER (PARTITION BY coalesce(inspected, 0)) AS class_start
    FROM legacy_readings
), places AS (
    SELECT *, row_number() OVER (PARTITION BY class ORDER BY row_no) AS turn,
           (row_number() OVER (ORDER BY class_start, row_no) - 1) % 5 AS remainder
    FROM classes
), shares AS (
    SELECT class, remainder::INTEGER AS fold,
           row_number() OVER (PARTITION BY class ORDER BY remainder) AS turn
    FROM places
)
SELECT row_no, class AS inspected, fold FROM places JOIN shares USING (class, turn)
"""

BALANCED_WEIGHTS = f"""
SELECT row_no, class AS inspected,
       count(*) OVER () / (count(DISTINCT class) OVER () * count(*) OVER (PARTITION BY class))
           AS weight
FROM (SELECT row_no, coalesce(inspected, 0) AS class FROM {READINGS} WHERE {TRAINING_MONTHS_FILTER})
"""

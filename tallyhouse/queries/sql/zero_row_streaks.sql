-- The streak of empty runs as it stood after each successful ingestion.
WITH runs AS (
    SELECT *, min(age) FILTER (rows_extracted > 0) OVER older AS loading_age, max(age) OVER older AS first_age
    FROM successful_runs
    WHERE stage = 'ingestion'
    WINDOW older AS (PARTITION BY source_system, resource ORDER BY age DESC)
)
SELECT r.run_id, r.task_id, r.try_number, r.source_system, r.resource, r.finished_at, r.age,
       count(*) FILTER (empty.age < coalesce(r.loading_age, r.first_age)) AS streak,
       count(*) FILTER (empty.age < coalesce(r.loading_age, r.first_age + 1)) AS exact_streak
FROM runs AS r
LEFT JOIN runs AS empty
  ON empty.source_system = r.source_system AND empty.resource = r.resource AND empty.age >= r.age
 AND empty.rows_extracted = 0
GROUP BY ALL

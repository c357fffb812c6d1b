-- Readings per stored slug text that the content dimension does not know, over the source tables registered as views under their names.
SELECT content_slug, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
       min(created_time) AS first_created, max(created_time) AS last_created
  FROM app_results
 WHERE content_slug IS NULL
    OR content_slug NOT IN ('activity_start', 'heart_rate', 'sleep_quality', 'steps', 'stress_level')
 GROUP BY 1

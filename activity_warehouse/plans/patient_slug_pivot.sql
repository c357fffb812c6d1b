-- Per patient, readings of each known slug (exact match) and of everything else, over the source tables registered as views under their names.
SELECT patient_id,
       CAST(count_if(content_slug = 'heart_rate') AS BIGINT) AS heart_rate,
       CAST(count_if(content_slug = 'steps') AS BIGINT) AS steps,
       CAST(count_if(content_slug = 'sleep_quality') AS BIGINT) AS sleep_quality,
       CAST(count_if(content_slug = 'activity_start') AS BIGINT) AS activity_start,
       CAST(count_if(content_slug = 'stress_level') AS BIGINT) AS stress_level,
       CAST(count_if(content_slug IS NULL OR content_slug NOT IN
             ('heart_rate', 'steps', 'sleep_quality', 'activity_start', 'stress_level')) AS BIGINT) AS other_readings
  FROM app_results WHERE patient_id IS NOT NULL GROUP BY 1

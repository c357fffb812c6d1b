-- Per patient and day: readings, heart-rate mean and extremes, steps, peak stress, over the source tables registered as views under their names.
SELECT a.patient_id, CAST(a.created_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN a.content_slug = 'heart_rate' THEN v.value END) AS avg_heart_rate,
       CAST(min(CASE WHEN a.content_slug = 'heart_rate' THEN v.value END) AS INTEGER) AS min_heart_rate,
       CAST(max(CASE WHEN a.content_slug = 'heart_rate' THEN v.value END) AS INTEGER) AS max_heart_rate,
       CAST(sum(CASE WHEN a.content_slug = 'steps' THEN v.value END) AS BIGINT) AS total_steps,
       CAST(max(CASE WHEN a.content_slug = 'stress_level' THEN v.value END) AS INTEGER) AS max_stress
  FROM app_results a LEFT JOIN (SELECT app_result_id, value FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
                                      FROM integer_app_results) WHERE rn = 1) v ON v.app_result_id = a.id
 WHERE a.patient_id IS NOT NULL
 GROUP BY 1, 2

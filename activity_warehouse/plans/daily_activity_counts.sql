-- Readings and distinct active patients per UTC day and content label, over the source tables registered as views under their names.
WITH r AS (
  SELECT i.app_result_id, i.content_slug, i.created_time FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM integer_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'IntegerAppResult'
  WHERE c.rn = 1) i
  UNION ALL SELECT app_result_id, content_slug, created_time FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.from_value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM range_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'RangeAppResult'
  WHERE c.rn = 1) r
  UNION ALL SELECT app_result_id, content_slug, created_time FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM datetime_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'DateTimeAppResult'
  WHERE c.rn = 1) d
)
SELECT CAST(r.created_time AS DATE) AS day, CASE WHEN r.content_slug = 'activity_start' THEN 'Activity Start'
              WHEN r.content_slug = 'heart_rate' THEN 'Heart Rate'
              WHEN r.content_slug = 'sleep_quality' THEN 'Sleep Quality'
              WHEN r.content_slug = 'steps' THEN 'Steps'
              WHEN r.content_slug = 'stress_level' THEN 'Stress Level'
              ELSE 'Unknown' END AS content_name,
       CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT a.patient_id) AS BIGINT) AS patients
  FROM r JOIN app_results a ON a.id = r.app_result_id
 GROUP BY 1, 2

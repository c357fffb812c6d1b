-- Build staging, then replace the content dimension from it, over the source tables registered as views under their names.
WITH landed AS (
  SELECT app_result_id, content_slug, created_time, modified_time, 'integer' AS activity_type,
         CAST(CAST(value AS BIGINT) AS VARCHAR) AS value
    FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM integer_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'IntegerAppResult'
  WHERE c.rn = 1) i
  UNION ALL
  SELECT app_result_id, content_slug, created_time, modified_time, 'range' AS activity_type,
         CAST(from_value AS VARCHAR) || ' - ' || CAST(to_value AS VARCHAR) AS value
    FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.from_value, c.to_value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM range_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'RangeAppResult'
  WHERE c.rn = 1) r
  UNION ALL
  SELECT app_result_id, content_slug, created_time, modified_time, 'date_time' AS activity_type,
         CAST(value AS VARCHAR) || '+00' AS value
    FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM datetime_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'DateTimeAppResult'
  WHERE c.rn = 1) d
),
staging AS (
  SELECT md5(coalesce(CAST(app_result_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(content_slug, '_dbt_utils_surrogate_key_null_')) AS user_activity_key, app_result_id, content_slug, created_time, modified_time,
         activity_type, value
    FROM landed
)
SELECT content_slug, CASE WHEN content_slug = 'activity_start' THEN 'Activity Start'
              WHEN content_slug = 'heart_rate' THEN 'Heart Rate'
              WHEN content_slug = 'sleep_quality' THEN 'Sleep Quality'
              WHEN content_slug = 'steps' THEN 'Steps'
              WHEN content_slug = 'stress_level' THEN 'Stress Level'
              ELSE 'Unknown' END AS content_name, CASE WHEN content_slug = 'activity_start' THEN 'When user starts activity'
              WHEN content_slug = 'heart_rate' THEN 'User''s heart rate'
              WHEN content_slug = 'sleep_quality' THEN 'User''s sleep quality score'
              WHEN content_slug = 'steps' THEN 'Number of steps taken'
              WHEN content_slug = 'stress_level' THEN 'User''s reported stress'
              ELSE 'Unknown content type' END AS description
  FROM (SELECT DISTINCT content_slug FROM staging) s

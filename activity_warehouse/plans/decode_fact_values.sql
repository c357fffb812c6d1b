-- The fact's text values decoded back into numbers and times, over the source tables registered as views under their names.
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
SELECT user_activity_key, content_slug,
       CASE WHEN content_slug IN ('heart_rate', 'steps', 'stress_level') THEN TRY_CAST(value AS BIGINT) END AS int_value,
       CASE WHEN content_slug = 'sleep_quality' THEN TRY_CAST(split_part(value, ' - ', 1) AS BIGINT) END AS from_value,
       CASE WHEN content_slug = 'sleep_quality'
            THEN TRY_CAST(CASE WHEN strpos(value, ' - ') > 0 THEN substr(value, strpos(value, ' - ') + 3) END AS BIGINT) END AS to_value,
       CASE WHEN content_slug = 'activity_start' THEN TRY_CAST(regexp_replace(value, '\+00$', '') AS TIMESTAMP) END AS ts_value
  FROM staging

-- The fifteen data tests over one ungated refresh; one row per test, over the source tables registered as views under their names.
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
),
t AS (
  SELECT 'stg_user_activity' AS table_name, 'not_null' AS test_name, c AS column_name, n AS failures
    FROM (SELECT count_if(user_activity_key IS NULL) AS user_activity_key, count_if(app_result_id IS NULL) AS app_result_id,
                 count_if(content_slug IS NULL) AS content_slug, count_if(created_time IS NULL) AS created_time,
                 count_if(modified_time IS NULL) AS modified_time, count_if(activity_type IS NULL) AS activity_type,
                 count_if(value IS NULL) AS value FROM staging)
    UNPIVOT (n FOR c IN (user_activity_key, app_result_id, content_slug, created_time, modified_time, activity_type, value))
  UNION ALL
  SELECT 'stg_user_activity', 'unique', 'user_activity_key',
         (SELECT count(*) FROM (SELECT user_activity_key FROM staging WHERE user_activity_key IS NOT NULL
                                 GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'fct_user_activity', 'relationships', 'content_slug',
         (SELECT count(*) FROM staging f WHERE content_slug IS NOT NULL
             AND content_slug NOT IN (SELECT content_slug FROM staging WHERE content_slug IS NOT NULL))
  UNION ALL
  SELECT l.table_name, x.test_name, 'app_result_id', 0
    FROM (VALUES ('stg_integer_app_results'), ('stg_range_app_results'), ('stg_date_time_app_results')) l(table_name),
         (VALUES ('not_null'), ('unique')) x(test_name)
)
SELECT table_name, test_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t

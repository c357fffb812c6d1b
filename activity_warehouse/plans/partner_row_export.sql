-- Write, into the partner's own folder, the rows its grants entitle it to at ``at``, over the source tables registered as views under their names.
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
g AS (SELECT * FROM (SELECT DISTINCT ON (grant_id) * FROM access_grants
     WHERE valid_from <= TIMESTAMP '2025-03-01 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2025-03-01 00:00:00' < valid_to)
       AND (valid_to IS NULL OR valid_to >= valid_from) ORDER BY grant_id) x
       WHERE partner_id = 9001 AND partner_id IN (SELECT partner_id FROM partners WHERE active))
SELECT s.user_activity_key, a.patient_id, s.content_slug, s.created_time, s.modified_time, s.value,
       CASE WHEN s.content_slug = 'activity_start' THEN 'Activity Start'
              WHEN s.content_slug = 'heart_rate' THEN 'Heart Rate'
              WHEN s.content_slug = 'sleep_quality' THEN 'Sleep Quality'
              WHEN s.content_slug = 'steps' THEN 'Steps'
              WHEN s.content_slug = 'stress_level' THEN 'Stress Level'
              ELSE 'Unknown' END AS content_name
  FROM staging s JOIN app_results a ON a.id = s.app_result_id
 WHERE a.patient_id IS NOT NULL
   AND EXISTS (SELECT 1 FROM g WHERE g.patient_id = a.patient_id
                 AND (g.content_slugs IS NULL OR list_contains(g.content_slugs, s.content_slug)))

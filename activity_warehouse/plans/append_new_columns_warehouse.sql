-- The fact after two loads, the second with patient_id and device_id new in the source, over the source tables registered as views under their names.
WITH child AS (
  SELECT 'IntegerAppResult' AS polymorphic_type, id, app_result_id, CAST(value AS VARCHAR) AS value FROM integer_app_results
  UNION ALL
  SELECT 'DateTimeAppResult', id, app_result_id, CAST(value AS VARCHAR) || '+00' FROM datetime_app_results
  UNION ALL
  SELECT 'RangeAppResult', id, app_result_id, CAST(from_value AS VARCHAR) || ' - ' || CAST(to_value AS VARCHAR)
    FROM range_app_results
),
reading AS (
  SELECT p.*, c.value, p.modified_time < TIMESTAMP '2025-02-15 00:00:00' AS early
    FROM app_results p JOIN child c ON c.app_result_id = p.id AND c.polymorphic_type = p.polymorphic_type
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY c.id DESC) = 1
),
staged AS (  -- the second load takes what changed after the newest creation time of its type in staging
  SELECT *, max(created_time) FILTER (early) OVER (PARTITION BY polymorphic_type) AS mark FROM reading
)
SELECT md5(CAST(id AS VARCHAR) || '-' || coalesce(content_slug, '_dbt_utils_surrogate_key_null_')) AS user_activity_key,
       id AS app_result_id, content_slug, created_time, modified_time, value,
       CASE WHEN NOT early THEN patient_id END AS patient_id, CASE WHEN NOT early THEN device_id END AS device_id
  FROM staged WHERE early OR mark IS NULL OR modified_time > mark

-- The activity fact kept current from the feed; the newest version wins per key, over the source tables registered as views under their names.
WITH c AS (
  SELECT *, md5(coalesce(CAST(app_result_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || coalesce(content_slug, '_dbt_utils_surrogate_key_null_')) AS user_activity_key, CASE WHEN polymorphic_type = 'IntegerAppResult' THEN CAST(payload.int_value AS VARCHAR)
            WHEN polymorphic_type = 'DateTimeAppResult' THEN CAST(payload.ts_value AS VARCHAR) || '+00'
            WHEN polymorphic_type = 'RangeAppResult'
              THEN CAST(payload.from_value AS VARCHAR) || ' - ' || CAST(payload.to_value AS VARCHAR) END AS value FROM result_changes
   WHERE op <> 'delete' AND ((polymorphic_type = 'IntegerAppResult' AND payload.int_value IS NOT NULL)
      OR (polymorphic_type = 'DateTimeAppResult' AND payload.ts_value IS NOT NULL)
      OR (polymorphic_type = 'RangeAppResult' AND (payload.from_value IS NOT NULL OR payload.to_value IS NOT NULL))))
SELECT user_activity_key, app_result_id, content_slug, created_time, modified_time, value
  FROM c QUALIFY row_number() OVER (PARTITION BY user_activity_key ORDER BY modified_time DESC, change_id DESC) = 1

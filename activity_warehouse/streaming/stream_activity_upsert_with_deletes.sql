-- The activity fact kept current from the feed, without deleted readings, over the source tables registered as views under their names.
WITH gone AS (
  SELECT app_result_id, max((modified_time, change_id)) AS version FROM result_changes WHERE op = 'delete' GROUP BY ALL
),
c AS (
  SELECT r.*, md5(CAST(app_result_id AS VARCHAR) || '-' || coalesce(content_slug, '_dbt_utils_surrogate_key_null_')) AS user_activity_key,
         CASE polymorphic_type WHEN 'IntegerAppResult' THEN CAST(payload.int_value AS VARCHAR)
              WHEN 'DateTimeAppResult' THEN CAST(payload.ts_value AS VARCHAR) || '+00'
              ELSE CAST(payload.from_value AS VARCHAR) || ' - ' || CAST(payload.to_value AS VARCHAR) END AS value
    FROM result_changes r LEFT JOIN gone g USING (app_result_id)
   WHERE op <> 'delete' AND (g.version IS NULL OR (r.modified_time, r.change_id) > g.version)
     AND CASE polymorphic_type WHEN 'IntegerAppResult' THEN payload.int_value IS NOT NULL
              WHEN 'DateTimeAppResult' THEN payload.ts_value IS NOT NULL
              WHEN 'RangeAppResult' THEN coalesce(payload.from_value, payload.to_value) IS NOT NULL END
)
SELECT user_activity_key, app_result_id, content_slug, created_time, modified_time, value
  FROM c QUALIFY row_number() OVER (PARTITION BY user_activity_key ORDER BY modified_time DESC, change_id DESC) = 1

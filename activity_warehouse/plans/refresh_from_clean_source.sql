-- The fact loaded from source rows that break no constraint, over the source tables registered as views under their names.
WITH parent AS (
  SELECT * FROM app_results
   WHERE polymorphic_type IS NOT NULL AND created_time IS NOT NULL AND modified_time IS NOT NULL AND content_slug IS NOT NULL
     AND length(content_slug) <= 255 AND length(polymorphic_type) <= 255
  QUALIFY count(*) OVER (PARTITION BY id) = 1
),
child AS (
  SELECT * FROM (
    SELECT 'IntegerAppResult' AS polymorphic_type, id, app_result_id, CAST(value AS VARCHAR) AS value,
           count(*) OVER (PARTITION BY id) AS copies FROM integer_app_results
    UNION ALL
    SELECT 'DateTimeAppResult', id, app_result_id, CAST(value AS VARCHAR) || '+00', count(*) OVER (PARTITION BY id)
      FROM datetime_app_results
    UNION ALL
    SELECT 'RangeAppResult', id, app_result_id,
           CASE WHEN from_value <= to_value THEN CAST(from_value AS VARCHAR) || ' - ' || CAST(to_value AS VARCHAR) END,
           count(*) OVER (PARTITION BY id) FROM range_app_results)
   WHERE copies = 1 AND value IS NOT NULL
)
SELECT md5(CAST(p.id AS VARCHAR) || '-' || content_slug) AS user_activity_key, p.id AS app_result_id, content_slug,
       created_time, modified_time, value
  FROM parent p JOIN child c ON c.app_result_id = p.id AND c.polymorphic_type = p.polymorphic_type
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY c.id DESC) = 1

-- Readings on which the change feed and the application snapshot disagree, over the source tables registered as views under their names.
WITH f AS (SELECT *, CASE WHEN polymorphic_type = 'IntegerAppResult' THEN CAST(payload.int_value AS VARCHAR)
            WHEN polymorphic_type = 'DateTimeAppResult' THEN CAST(payload.ts_value AS VARCHAR) || '+00'
            WHEN polymorphic_type = 'RangeAppResult'
              THEN CAST(payload.from_value AS VARCHAR) || ' - ' || CAST(payload.to_value AS VARCHAR) END AS f_value FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id
            ORDER BY modified_time DESC, change_id DESC) AS vn FROM result_changes) WHERE vn = 1) x WHERE op <> 'delete'),
s AS (SELECT p.*, v.value AS s_value FROM app_results p LEFT JOIN (SELECT app_result_id, ptype, value FROM (
     SELECT app_result_id, 'IntegerAppResult' AS ptype, CAST(value AS VARCHAR) AS value, id FROM integer_app_results
     UNION ALL SELECT app_result_id, 'RangeAppResult', CAST(from_value AS VARCHAR) || ' - ' || CAST(to_value AS VARCHAR), id FROM range_app_results
     UNION ALL SELECT app_result_id, 'DateTimeAppResult', CAST(value AS VARCHAR) || '+00', id FROM datetime_app_results)
   QUALIFY row_number() OVER (PARTITION BY app_result_id, ptype ORDER BY id DESC) = 1) v
        ON v.app_result_id = p.id AND v.ptype = p.polymorphic_type)
SELECT coalesce(f.app_result_id, s.id) AS app_result_id,
       CASE WHEN s.id IS NULL THEN 'missing_in_snapshot'
            WHEN f.app_result_id IS NULL THEN 'missing_in_feed'
            WHEN f.polymorphic_type IS DISTINCT FROM s.polymorphic_type OR f.content_slug IS DISTINCT FROM s.content_slug
              OR f.created_time IS DISTINCT FROM s.created_time OR f.modified_time IS DISTINCT FROM s.modified_time
              OR f.patient_id IS DISTINCT FROM s.patient_id THEN 'parent_differs'
            WHEN f.f_value IS DISTINCT FROM s.s_value THEN 'value_differs' END AS issue
  FROM f FULL OUTER JOIN s ON s.id = f.app_result_id
 WHERE issue IS NOT NULL

-- Per patient and slug, the most recent live reading and its value, over the source tables registered as views under their names.
WITH cur AS (SELECT * FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id
            ORDER BY modified_time DESC, change_id DESC) AS vn FROM result_changes) WHERE vn = 1) x
              WHERE op <> 'delete' AND patient_id IS NOT NULL AND content_slug IS NOT NULL)
SELECT patient_id, content_slug, app_result_id, created_time, modified_time, CASE WHEN polymorphic_type = 'IntegerAppResult' THEN CAST(payload.int_value AS VARCHAR)
            WHEN polymorphic_type = 'DateTimeAppResult' THEN CAST(payload.ts_value AS VARCHAR) || '+00'
            WHEN polymorphic_type = 'RangeAppResult'
              THEN CAST(payload.from_value AS VARCHAR) || ' - ' || CAST(payload.to_value AS VARCHAR) END AS value
  FROM cur QUALIFY row_number() OVER (PARTITION BY patient_id, content_slug ORDER BY created_time DESC, app_result_id DESC) = 1

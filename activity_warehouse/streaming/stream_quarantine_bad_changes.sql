-- Route unloadable feed rows to a quarantine with a reason; pass the rest on, over the source tables registered as views under their names.
SELECT change_id, app_result_id, reason FROM (
  SELECT change_id, app_result_id,
         CASE WHEN content_slug IS NULL OR trim(content_slug) = '' THEN 'null_slug'
              WHEN polymorphic_type IS NULL OR polymorphic_type NOT IN ('IntegerAppResult', 'RangeAppResult', 'DateTimeAppResult') THEN 'unknown_type'
              WHEN (polymorphic_type = 'IntegerAppResult' AND payload.int_value IS NULL)
                OR (polymorphic_type = 'DateTimeAppResult' AND payload.ts_value IS NULL)
                OR (polymorphic_type = 'RangeAppResult' AND payload.from_value IS NULL AND payload.to_value IS NULL) THEN 'missing_value'
              WHEN polymorphic_type = 'RangeAppResult' AND payload.from_value > payload.to_value THEN 'bad_range' END AS reason
    FROM (SELECT DISTINCT ON (change_id) * FROM result_changes ORDER BY change_id) f WHERE op <> 'delete')
 WHERE reason IS NOT NULL

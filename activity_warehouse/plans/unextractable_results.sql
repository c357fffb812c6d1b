-- Parent readings that none of the three extracts will ever pick up, over the source tables registered as views under their names.
SELECT p.id, p.polymorphic_type, p.content_slug,
       CASE WHEN CASE p.polymorphic_type WHEN 'IntegerAppResult' THEN 'integer_app_results'
                                WHEN 'RangeAppResult' THEN 'range_app_results'
                                WHEN 'DateTimeAppResult' THEN 'datetime_app_results' END IS NULL THEN 'unknown_type'
            WHEN EXISTS (SELECT 1 FROM (SELECT 'integer_app_results' AS child_table, id, app_result_id FROM integer_app_results
   UNION ALL SELECT 'range_app_results', id, app_result_id FROM range_app_results
   UNION ALL SELECT 'datetime_app_results', id, app_result_id FROM datetime_app_results) k WHERE k.app_result_id = p.id AND k.child_table = CASE p.polymorphic_type WHEN 'IntegerAppResult' THEN 'integer_app_results'
                                WHEN 'RangeAppResult' THEN 'range_app_results'
                                WHEN 'DateTimeAppResult' THEN 'datetime_app_results' END) THEN NULL
            WHEN EXISTS (SELECT 1 FROM (SELECT 'integer_app_results' AS child_table, id, app_result_id FROM integer_app_results
   UNION ALL SELECT 'range_app_results', id, app_result_id FROM range_app_results
   UNION ALL SELECT 'datetime_app_results', id, app_result_id FROM datetime_app_results) k WHERE k.app_result_id = p.id) THEN 'type_mismatch'
            ELSE 'no_child' END AS reason
  FROM app_results p
 WHERE CASE p.polymorphic_type WHEN 'IntegerAppResult' THEN 'integer_app_results'
                                WHEN 'RangeAppResult' THEN 'range_app_results'
                                WHEN 'DateTimeAppResult' THEN 'datetime_app_results' END IS NULL
    OR NOT EXISTS (SELECT 1 FROM (SELECT 'integer_app_results' AS child_table, id, app_result_id FROM integer_app_results
   UNION ALL SELECT 'range_app_results', id, app_result_id FROM range_app_results
   UNION ALL SELECT 'datetime_app_results', id, app_result_id FROM datetime_app_results) k WHERE k.app_result_id = p.id AND k.child_table = CASE p.polymorphic_type WHEN 'IntegerAppResult' THEN 'integer_app_results'
                                WHEN 'RangeAppResult' THEN 'range_app_results'
                                WHEN 'DateTimeAppResult' THEN 'datetime_app_results' END)

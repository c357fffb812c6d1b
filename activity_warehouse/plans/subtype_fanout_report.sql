-- Readings that have more than one child row, over the source tables registered as views under their names.
SELECT k.app_result_id, CAST(count(*) AS BIGINT) AS child_count,
       CAST(count(DISTINCT k.child_table) AS INTEGER) AS tables_used,
       max(CASE WHEN k.child_table = CASE p.polymorphic_type WHEN 'IntegerAppResult' THEN 'integer_app_results'
                                WHEN 'RangeAppResult' THEN 'range_app_results'
                                WHEN 'DateTimeAppResult' THEN 'datetime_app_results' END THEN k.id END) AS kept_child_id
  FROM (SELECT 'integer_app_results' AS child_table, id, app_result_id FROM integer_app_results
   UNION ALL SELECT 'range_app_results', id, app_result_id FROM range_app_results
   UNION ALL SELECT 'datetime_app_results', id, app_result_id FROM datetime_app_results) k LEFT JOIN app_results p ON p.id = k.app_result_id
 GROUP BY 1 HAVING count(*) > 1

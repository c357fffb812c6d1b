-- Child rows whose parent reading no longer exists, over the source tables registered as views under their names.
SELECT 'integer_app_results' AS table_name, id, app_result_id FROM integer_app_results c WHERE NOT EXISTS (SELECT 1 FROM app_results p WHERE p.id = c.app_result_id)
UNION ALL
SELECT 'range_app_results' AS table_name, id, app_result_id FROM range_app_results c WHERE NOT EXISTS (SELECT 1 FROM app_results p WHERE p.id = c.app_result_id)
UNION ALL
SELECT 'datetime_app_results' AS table_name, id, app_result_id FROM datetime_app_results c WHERE NOT EXISTS (SELECT 1 FROM app_results p WHERE p.id = c.app_result_id)

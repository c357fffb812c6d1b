-- Delete the readings the feed reports deleted, from the parent and all child tables, over the source tables registered as views under their names.
SELECT 'app_results' AS table_name, id FROM app_results WHERE id IN (SELECT DISTINCT app_result_id FROM result_changes WHERE op = 'delete')
UNION ALL SELECT 'integer_app_results', id FROM integer_app_results WHERE app_result_id IN (SELECT DISTINCT app_result_id FROM result_changes WHERE op = 'delete')
UNION ALL SELECT 'range_app_results', id FROM range_app_results WHERE app_result_id IN (SELECT DISTINCT app_result_id FROM result_changes WHERE op = 'delete')
UNION ALL SELECT 'datetime_app_results', id FROM datetime_app_results WHERE app_result_id IN (SELECT DISTINCT app_result_id FROM result_changes WHERE op = 'delete')

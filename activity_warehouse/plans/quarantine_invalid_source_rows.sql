-- Write rows that break the source constraints to a quarantine (with reasons), over the source tables registered as views under their names.
SELECT DISTINCT * FROM (
SELECT 'app_results' AS table_name, id, 'null_column' AS reason, 'polymorphic_type' AS column_name FROM app_results WHERE polymorphic_type IS NULL
UNION ALL
SELECT 'app_results' AS table_name, id, 'null_column' AS reason, 'created_time' AS column_name FROM app_results WHERE created_time IS NULL
UNION ALL
SELECT 'app_results' AS table_name, id, 'null_column' AS reason, 'modified_time' AS column_name FROM app_results WHERE modified_time IS NULL
UNION ALL
SELECT 'app_results' AS table_name, id, 'null_column' AS reason, 'content_slug' AS column_name FROM app_results WHERE content_slug IS NULL
UNION ALL
SELECT 'app_results', id, 'duplicate_id', 'id' FROM app_results WHERE id IN (SELECT id FROM app_results GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'integer_app_results' AS table_name, id, 'null_column' AS reason, 'app_result_id' AS column_name FROM integer_app_results WHERE app_result_id IS NULL
UNION ALL
SELECT 'integer_app_results' AS table_name, id, 'null_column' AS reason, 'value' AS column_name FROM integer_app_results WHERE value IS NULL
UNION ALL
SELECT 'integer_app_results', id, 'duplicate_id', 'id' FROM integer_app_results WHERE id IN (SELECT id FROM integer_app_results GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'integer_app_results', id, 'missing_parent', 'app_result_id' FROM integer_app_results c WHERE app_result_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_results p WHERE p.id = c.app_result_id)
UNION ALL
SELECT 'datetime_app_results' AS table_name, id, 'null_column' AS reason, 'app_result_id' AS column_name FROM datetime_app_results WHERE app_result_id IS NULL
UNION ALL
SELECT 'datetime_app_results' AS table_name, id, 'null_column' AS reason, 'value' AS column_name FROM datetime_app_results WHERE value IS NULL
UNION ALL
SELECT 'datetime_app_results', id, 'duplicate_id', 'id' FROM datetime_app_results WHERE id IN (SELECT id FROM datetime_app_results GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'datetime_app_results', id, 'missing_parent', 'app_result_id' FROM datetime_app_results c WHERE app_result_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_results p WHERE p.id = c.app_result_id)
UNION ALL
SELECT 'range_app_results' AS table_name, id, 'null_column' AS reason, 'app_result_id' AS column_name FROM range_app_results WHERE app_result_id IS NULL
UNION ALL
SELECT 'range_app_results' AS table_name, id, 'null_column' AS reason, 'from_value' AS column_name FROM range_app_results WHERE from_value IS NULL
UNION ALL
SELECT 'range_app_results' AS table_name, id, 'null_column' AS reason, 'to_value' AS column_name FROM range_app_results WHERE to_value IS NULL
UNION ALL
SELECT 'range_app_results', id, 'duplicate_id', 'id' FROM range_app_results WHERE id IN (SELECT id FROM range_app_results GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'range_app_results', id, 'missing_parent', 'app_result_id' FROM range_app_results c WHERE app_result_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_results p WHERE p.id = c.app_result_id)
UNION ALL
SELECT 'app_results', id, 'too_long', 'content_slug' FROM app_results WHERE length(content_slug) > 255
UNION ALL
SELECT 'app_results', id, 'too_long', 'polymorphic_type' FROM app_results WHERE length(polymorphic_type) > 255
UNION ALL
SELECT 'range_app_results', id, 'bad_range', 'from_value' FROM range_app_results WHERE from_value > to_value
)

-- Primary-key, not-null and 255-character breaches of the application tables, over the source tables registered as views under their names.
SELECT 'app_results' AS table_name, id, 'id' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM app_results WHERE id IS NULL
UNION ALL
SELECT 'app_results' AS table_name, id, 'polymorphic_type' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM app_results WHERE polymorphic_type IS NULL
UNION ALL
SELECT 'app_results' AS table_name, id, 'created_time' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM app_results WHERE created_time IS NULL
UNION ALL
SELECT 'app_results' AS table_name, id, 'modified_time' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM app_results WHERE modified_time IS NULL
UNION ALL
SELECT 'app_results' AS table_name, id, 'content_slug' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM app_results WHERE content_slug IS NULL
UNION ALL
SELECT 'app_results', id, 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM app_results WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'integer_app_results' AS table_name, id, 'id' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM integer_app_results WHERE id IS NULL
UNION ALL
SELECT 'integer_app_results' AS table_name, id, 'app_result_id' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM integer_app_results WHERE app_result_id IS NULL
UNION ALL
SELECT 'integer_app_results' AS table_name, id, 'value' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM integer_app_results WHERE value IS NULL
UNION ALL
SELECT 'integer_app_results', id, 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM integer_app_results WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'datetime_app_results' AS table_name, id, 'id' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM datetime_app_results WHERE id IS NULL
UNION ALL
SELECT 'datetime_app_results' AS table_name, id, 'app_result_id' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM datetime_app_results WHERE app_result_id IS NULL
UNION ALL
SELECT 'datetime_app_results' AS table_name, id, 'value' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM datetime_app_results WHERE value IS NULL
UNION ALL
SELECT 'datetime_app_results', id, 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM datetime_app_results WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'range_app_results' AS table_name, id, 'id' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM range_app_results WHERE id IS NULL
UNION ALL
SELECT 'range_app_results' AS table_name, id, 'app_result_id' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM range_app_results WHERE app_result_id IS NULL
UNION ALL
SELECT 'range_app_results' AS table_name, id, 'from_value' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM range_app_results WHERE from_value IS NULL
UNION ALL
SELECT 'range_app_results' AS table_name, id, 'to_value' AS column_name, 'not_null' AS rule, CAST(1 AS BIGINT) AS occurrences FROM range_app_results WHERE to_value IS NULL
UNION ALL
SELECT 'range_app_results', id, 'id', 'primary_key', CAST(count(*) AS BIGINT) FROM range_app_results WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'app_results', id, 'content_slug', 'max_length', CAST(1 AS BIGINT) FROM app_results WHERE length(content_slug) > 255
UNION ALL
SELECT 'app_results', id, 'polymorphic_type', 'max_length', CAST(1 AS BIGINT) FROM app_results WHERE length(polymorphic_type) > 255

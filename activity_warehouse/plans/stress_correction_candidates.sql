-- Integer child rows (with parent ids) whose parent has exactly this slug, over the source tables registered as views under their names.
SELECT c.id, c.app_result_id FROM integer_app_results c
 WHERE c.app_result_id IN (SELECT id FROM app_results WHERE content_slug = 'stress_level')

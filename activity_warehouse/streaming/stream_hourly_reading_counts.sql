-- Newly recorded readings per hour of creation and slug; late arrivals counted in their hour, over the source tables registered as views under their names.
SELECT date_trunc('hour', created_time) AS window_start, content_slug,
       CAST(count(DISTINCT app_result_id) AS BIGINT) AS readings, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
  FROM (SELECT DISTINCT ON (change_id) * FROM result_changes ORDER BY change_id) f WHERE op = 'insert' GROUP BY 1, 2

-- Apply stress corrections to integer children and move their parents' modified_time, over the source tables registered as views under their names.
SELECT c.id, c.app_result_id,
       CAST(CASE WHEN k.corr_time IS NOT NULL THEN k.new_value ELSE c.value END AS INTEGER) AS value,
       CASE WHEN k.corr_time IS NOT NULL THEN greatest(p.modified_time, k.corr_time) ELSE p.modified_time END AS modified_time
  FROM integer_app_results c LEFT JOIN (SELECT app_result_id, payload.int_value AS new_value, modified_time AS corr_time
     FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id
            ORDER BY modified_time DESC, change_id DESC) AS vn FROM (SELECT * FROM result_changes WHERE op = 'update' AND content_slug = 'stress_level' AND payload.int_value IS NOT NULL)) WHERE vn = 1) x) k ON k.app_result_id = c.app_result_id
  LEFT JOIN app_results p ON p.id = c.app_result_id

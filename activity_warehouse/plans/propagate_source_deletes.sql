-- Remove deleted readings from the landing, staging and fact tables, over the source tables registered as views under their names.
SELECT v.app_result_id, v.content_slug, d.deleted_time
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id
            ORDER BY modified_time DESC, change_id DESC) AS vn FROM (SELECT * FROM result_changes WHERE op <> 'delete')) WHERE vn = 1) v
  JOIN (SELECT app_result_id, max(modified_time) AS deleted_time FROM result_changes WHERE op = 'delete' GROUP BY 1) d
    USING (app_result_id)

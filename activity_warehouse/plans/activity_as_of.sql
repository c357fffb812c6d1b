-- Every live reading with its values as it stood at ``as_of`` (a naive time), over the source tables registered as views under their names.
SELECT app_result_id, polymorphic_type, content_slug, patient_id, created_time, modified_time,
       payload.int_value AS int_value, payload.ts_value AS ts_value, payload.from_value AS from_value,
       payload.to_value AS to_value, payload.text_value AS text_value
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id
            ORDER BY modified_time DESC, change_id DESC) AS vn FROM (SELECT * FROM result_changes WHERE modified_time <= TIMESTAMP '2025-03-01 00:00:00')) WHERE vn = 1)
 WHERE op <> 'delete'

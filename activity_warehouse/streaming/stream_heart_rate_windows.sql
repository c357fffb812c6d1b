-- Per patient and hour: heart-rate readings, min, max and mean, over the source tables registered as views under their names.
WITH v AS (SELECT * FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id
            ORDER BY modified_time DESC, change_id DESC) AS vn FROM (SELECT * FROM result_changes WHERE op <> 'delete' AND content_slug = 'heart_rate')) WHERE vn = 1) x
            WHERE app_result_id NOT IN (SELECT app_result_id FROM result_changes WHERE op = 'delete')
              AND payload.int_value IS NOT NULL)
SELECT patient_id, date_trunc('hour', created_time) AS window_start, CAST(count(*) AS BIGINT) AS readings,
       min(payload.int_value) AS min_bpm, max(payload.int_value) AS max_bpm, avg(payload.int_value) AS avg_bpm
  FROM v GROUP BY 1, 2

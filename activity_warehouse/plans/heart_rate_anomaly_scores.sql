-- Later heart-rate readings scored against each patient's early baseline, over the source tables registered as views under their names.
WITH v AS (SELECT a.id AS app_result_id, a.patient_id, a.created_time, v.value
    FROM app_results a JOIN (SELECT app_result_id, value FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
                                      FROM integer_app_results) WHERE rn = 1) v ON v.app_result_id = a.id
   WHERE a.content_slug = 'heart_rate' AND a.patient_id IS NOT NULL AND v.value IS NOT NULL),
m AS (SELECT patient_id, avg(value) AS mu, stddev_pop(value) AS sd FROM v
       WHERE created_time < TIMESTAMP '2025-02-24 00:00:00' GROUP BY 1 HAVING count(*) >= 30 AND stddev_pop(value) > 0)
SELECT v.app_result_id, v.patient_id, CAST(v.value AS INTEGER) AS value, (v.value - m.mu) / m.sd AS z_score,
       abs((v.value - m.mu) / m.sd) > 3 AS is_anomaly
  FROM v JOIN m USING (patient_id) WHERE v.created_time >= TIMESTAMP '2025-02-24 00:00:00'

-- Each heart-rate reading with the patient's trailing 24-hour mean (ends inclusive), over the source tables registered as views under their names.
SELECT app_result_id, patient_id, created_time, CAST(value AS INTEGER) AS value,
       CAST(count(*) OVER w AS BIGINT) AS window_readings, avg(value) OVER w AS baseline_bpm
  FROM (SELECT a.id AS app_result_id, a.patient_id, a.created_time, v.value
    FROM app_results a JOIN (SELECT app_result_id, value FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
                                      FROM integer_app_results) WHERE rn = 1) v ON v.app_result_id = a.id
   WHERE a.content_slug = 'heart_rate' AND a.patient_id IS NOT NULL AND v.value IS NOT NULL) h
WINDOW w AS (PARTITION BY patient_id ORDER BY created_time
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)

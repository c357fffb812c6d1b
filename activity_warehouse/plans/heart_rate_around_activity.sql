-- Per activity start: mean heart rate in the three hours before and after it and the steps after, over the source tables registered as views under their names.
WITH measures AS (
  SELECT a.patient_id, a.created_time, a.content_slug, c.value
    FROM app_results a
    JOIN (SELECT app_result_id, arg_max(struct_pack(v := value), id).v AS value FROM integer_app_results GROUP BY 1) c
      ON c.app_result_id = a.id
   WHERE a.content_slug IN ('heart_rate', 'steps') AND c.value IS NOT NULL
), starts AS (
  SELECT a.id AS app_result_id, a.patient_id, c.value AS started
    FROM app_results a
    JOIN (SELECT app_result_id, arg_max(struct_pack(v := value), id).v AS value FROM datetime_app_results GROUP BY 1) c
      ON c.app_result_id = a.id
   WHERE a.content_slug = 'activity_start' AND a.patient_id IS NOT NULL AND c.value IS NOT NULL
)
SELECT s.app_result_id, s.patient_id, s.started,
       count(*) FILTER (m.content_slug = 'heart_rate' AND m.created_time < s.started) AS before_readings,
       avg(m.value) FILTER (m.content_slug = 'heart_rate' AND m.created_time < s.started) AS before_bpm,
       count(*) FILTER (m.content_slug = 'heart_rate' AND m.created_time >= s.started) AS after_readings,
       avg(m.value) FILTER (m.content_slug = 'heart_rate' AND m.created_time >= s.started) AS after_bpm,
       CAST(sum(m.value) FILTER (m.content_slug = 'steps' AND m.created_time >= s.started) AS BIGINT) AS steps_after
  FROM starts s
  LEFT JOIN measures m ON m.patient_id = s.patient_id AND m.created_time >= s.started - INTERVAL 3 HOURS
                      AND m.created_time < s.started + INTERVAL 3 HOURS
 GROUP BY 1, 2, 3

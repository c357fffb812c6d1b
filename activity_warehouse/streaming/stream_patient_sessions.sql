-- Wear sessions per patient: recorded readings separated by gaps of inactivity, over the source tables registered as views under their names.
WITH e AS (SELECT patient_id, app_result_id, created_time FROM (SELECT DISTINCT ON (change_id) * FROM result_changes ORDER BY change_id) f
             WHERE op = 'insert' AND patient_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_time) OVER w IS NULL
                       OR epoch_us(created_time) - epoch_us(lag(created_time) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS starts
        FROM e WINDOW w AS (PARTITION BY patient_id ORDER BY created_time)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY created_time, starts DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT patient_id, min(created_time) AS session_start, max(created_time) AS session_end,
       CAST(count(DISTINCT app_result_id) AS BIGINT) AS readings
  FROM s GROUP BY patient_id, sid

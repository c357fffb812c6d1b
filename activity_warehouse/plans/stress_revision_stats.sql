-- Per creation day: stress readings, how many were revised, mean lag, feed updates, over the source tables registered as views under their names.
WITH s AS (SELECT id, created_time, modified_time FROM app_results WHERE content_slug = 'stress_level'),
u AS (SELECT app_result_id, count(*) AS updates
        FROM (SELECT DISTINCT change_id, app_result_id FROM result_changes WHERE op = 'update') GROUP BY 1)
SELECT CAST(s.created_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count_if(s.modified_time > s.created_time) AS BIGINT) AS revised,
       avg(CASE WHEN s.modified_time > s.created_time
                THEN (epoch_us(s.modified_time) - epoch_us(s.created_time)) / 3600000000.0 END) AS avg_lag_hours,
       CAST(coalesce(sum(u.updates), 0) AS BIGINT) AS updates
  FROM s LEFT JOIN u ON u.app_result_id = s.id
 GROUP BY 1

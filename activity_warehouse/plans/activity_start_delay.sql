-- Per day: recorded activity starts, mean recording delay, future and epoch start times, over the source tables registered as views under their names.
WITH r AS (
  SELECT a.created_time, c.value
    FROM app_results a
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
                          FROM datetime_app_results) WHERE rn = 1) c ON c.app_result_id = a.id
   WHERE a.content_slug = 'activity_start' AND c.value IS NOT NULL
)
SELECT CAST(created_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       avg((epoch_us(created_time) - epoch_us(value)) / 1000000.0) AS avg_delay_s,
       CAST(count_if(value > created_time) AS BIGINT) AS future_values,
       CAST(count_if(value = TIMESTAMP '1970-01-01 00:00:00') AS BIGINT) AS epoch_values
  FROM r GROUP BY 1

-- Per creation day: readings, readings with a device, distinct devices, share, over the source tables registered as views under their names.
SELECT CAST(created_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(device_id) AS BIGINT) AS with_device, CAST(count(DISTINCT device_id) AS BIGINT) AS devices,
       count(device_id) / count(*) AS device_share
  FROM app_results GROUP BY 1

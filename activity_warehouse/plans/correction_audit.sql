-- How each corrected stress reading changed: first value, final value, corrections, lag, over the source tables registered as views under their names.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM result_changes WHERE content_slug = 'stress_level' ORDER BY change_id),
ins AS (SELECT app_result_id, payload.int_value AS original_value, modified_time AS recorded FROM c WHERE op = 'insert'
        QUALIFY row_number() OVER (PARTITION BY app_result_id ORDER BY modified_time, change_id) = 1),
fix AS (SELECT app_result_id, payload.int_value AS v, modified_time, change_id FROM c
         WHERE op = 'update' AND payload.int_value IS NOT NULL),
agg AS (SELECT app_result_id, count(*) AS corrections, min(modified_time) AS first_fix,
               arg_max(v, (modified_time, change_id)) AS final_value FROM fix GROUP BY 1)
SELECT a.app_result_id, i.original_value, a.final_value, CAST(a.corrections AS BIGINT) AS corrections,
       (epoch_us(a.first_fix) - epoch_us(i.recorded)) / 3600000000.0 AS first_correction_lag_hours,
       i.original_value IS DISTINCT FROM a.final_value AS value_changed
  FROM agg a LEFT JOIN ins i USING (app_result_id)

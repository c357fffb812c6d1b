-- Validity-interval history of every reading, one row per version, over the source tables registered as views under their names.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id, modified_time ORDER BY change_id DESC) AS rn
                   FROM result_changes WHERE op <> 'delete') WHERE rn = 1
), t AS (
  SELECT app_result_id, modified_time,
         lead(modified_time) OVER (PARTITION BY app_result_id ORDER BY modified_time) AS valid_to
    FROM (SELECT DISTINCT app_result_id, modified_time FROM result_changes)
)
SELECT v.app_result_id, v.modified_time AS valid_from, t.valid_to, t.valid_to IS NULL AS is_current, v.content_slug,
       v.payload.int_value AS int_value, v.payload.ts_value AS ts_value, v.payload.from_value AS from_value,
       v.payload.to_value AS to_value, v.payload.text_value AS text_value
  FROM v JOIN t USING (app_result_id, modified_time)

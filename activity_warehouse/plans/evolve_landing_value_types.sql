-- Land integer readings whose value sometimes arrives as text, over the source tables registered as views under their names.
WITH c AS (SELECT * FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id
            ORDER BY modified_time DESC, change_id DESC) AS vn FROM (SELECT * FROM result_changes WHERE polymorphic_type = 'IntegerAppResult')) WHERE vn = 1) x WHERE op <> 'delete'),
v AS (SELECT *, payload.int_value AS iv, payload.text_value AS tv,
             coalesce(regexp_full_match(payload.text_value, '-?[0-9]+'), false) AS conv FROM c)
SELECT app_result_id, content_slug, created_time, modified_time,
       coalesce(CAST(iv AS BIGINT), CASE WHEN conv THEN TRY_CAST(tv AS BIGINT) END) AS value,
       CASE WHEN iv IS NULL AND tv IS NOT NULL AND NOT (conv AND TRY_CAST(tv AS BIGINT) IS NOT NULL) THEN tv END AS value__v_text
  FROM v

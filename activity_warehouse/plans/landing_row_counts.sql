-- Rows each landing batch carries for one mark (None: a first load), not table totals, over the source tables registered as views under their names.
SELECT 'stg_integer_app_results' AS table_name, CAST(count(*) AS BIGINT) AS batch_rows
  FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM integer_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'IntegerAppResult'
  WHERE c.rn = 1) i
UNION ALL
SELECT 'stg_date_time_app_results', CAST(count(*) AS BIGINT)
  FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM datetime_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'DateTimeAppResult'
  WHERE c.rn = 1) d
UNION ALL
SELECT 'stg_range_app_results', CAST(count(*) AS BIGINT)
  FROM (SELECT c.app_result_id, p.content_slug, p.created_time, p.modified_time, c.from_value, c.to_value
  FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
          FROM range_app_results) c
  JOIN app_results p ON p.id = c.app_result_id AND p.polymorphic_type = 'RangeAppResult'
  WHERE c.rn = 1) r

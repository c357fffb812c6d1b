-- Readings that have carried more than one slug over their history, over the source tables registered as views under their names.
WITH s AS (
  SELECT app_result_id,
         list_sort(list(DISTINCT content_slug) FILTER (WHERE content_slug IS NOT NULL), 'ASC', 'NULLS LAST')
           || CASE WHEN count_if(content_slug IS NULL) > 0 THEN [NULL::VARCHAR] ELSE [] END AS slugs,
         count(DISTINCT content_slug) + CASE WHEN count_if(content_slug IS NULL) > 0 THEN 1 ELSE 0 END AS n
    FROM result_changes GROUP BY 1
),
l AS (
  SELECT app_result_id, content_slug AS latest_slug FROM result_changes
  QUALIFY row_number() OVER (PARTITION BY app_result_id ORDER BY modified_time DESC, change_id DESC) = 1
)
SELECT s.app_result_id, s.slugs, l.latest_slug FROM s JOIN l USING (app_result_id) WHERE s.n > 1

-- What brings each partner's copy from one instant to another, over the source tables registered as views under their names.
WITH instants(moment, t) AS (VALUES ('old', TIMESTAMP '2025-02-24 00:00:00'), ('new', TIMESTAMP '2025-02-25 00:00:00')),
state AS (
  SELECT moment, t, c.* FROM instants JOIN result_changes c ON c.arrived_time <= t
  QUALIFY row_number() OVER (PARTITION BY moment, app_result_id ORDER BY modified_time DESC, change_id DESC) = 1
),
held AS (
  SELECT DISTINCT s.moment, g.partner_id, s.app_result_id, s.change_id, s.patient_id, s.content_slug, s.created_time,
         s.modified_time,
         CASE polymorphic_type WHEN 'IntegerAppResult' THEN CAST(payload.int_value AS VARCHAR)
              WHEN 'DateTimeAppResult' THEN CAST(payload.ts_value AS VARCHAR) || '+00'
              WHEN 'RangeAppResult' THEN CAST(payload.from_value AS VARCHAR) || ' - ' || CAST(payload.to_value AS VARCHAR)
         END AS value
    FROM state s JOIN access_grants g ON g.patient_id = s.patient_id AND g.valid_from <= s.t
         AND (g.valid_to IS NULL OR s.t < g.valid_to)
         AND (g.content_slugs IS NULL OR list_contains(g.content_slugs, s.content_slug))
    JOIN partners p ON p.partner_id = g.partner_id AND p.active
   WHERE s.op <> 'delete'
)
SELECT partner_id, app_result_id,
       CASE WHEN o.change_id IS NULL THEN 'add' WHEN n.change_id IS NULL THEN 'remove' ELSE 'change' END AS action,
       n.patient_id, n.content_slug, n.created_time, n.modified_time, n.value
  FROM (SELECT * FROM held WHERE moment = 'old') o FULL JOIN (SELECT * FROM held WHERE moment = 'new') n
       USING (partner_id, app_result_id)
 WHERE o.change_id IS DISTINCT FROM n.change_id

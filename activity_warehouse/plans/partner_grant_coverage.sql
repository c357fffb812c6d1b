-- Per partner: grants in force at ``at``, patients covered, readings exposed, over the source tables registered as views under their names.
WITH g AS (SELECT * FROM (SELECT DISTINCT ON (grant_id) * FROM access_grants
     WHERE valid_from <= TIMESTAMP '2025-03-01 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2025-03-01 00:00:00' < valid_to)
       AND (valid_to IS NULL OR valid_to >= valid_from) ORDER BY grant_id) x),
ga AS (SELECT * FROM g WHERE partner_id IN (SELECT partner_id FROM partners WHERE active)),
e AS (SELECT ga.partner_id, count(DISTINCT a.id) AS exposed
        FROM ga JOIN app_results a ON a.patient_id = ga.patient_id
       WHERE ga.content_slugs IS NULL OR list_contains(ga.content_slugs, a.content_slug)
       GROUP BY 1)
SELECT p.partner_id, p.partner_name,
       CAST((SELECT count(DISTINCT grant_id) FROM g WHERE g.partner_id = p.partner_id) AS BIGINT) AS active_grants,
       CAST((SELECT count(DISTINCT patient_id) FROM g WHERE g.partner_id = p.partner_id) AS BIGINT) AS patients,
       CAST(coalesce(e.exposed, 0) AS BIGINT) AS exposed_readings
  FROM partners p LEFT JOIN e ON e.partner_id = p.partner_id

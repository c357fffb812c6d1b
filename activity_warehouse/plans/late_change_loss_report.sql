-- Feed changes that daily strict-mark loads would lose, optionally with a lookback, over the source tables registered as views under their names.
WITH c AS (SELECT *, CAST(arrived_time AS DATE) AS d FROM (SELECT DISTINCT ON (change_id) * FROM result_changes ORDER BY change_id) f WHERE op IN ('insert', 'update')),
m AS (SELECT polymorphic_type, d, max(mx) OVER (PARTITION BY polymorphic_type ORDER BY d
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM (SELECT polymorphic_type, d, max(modified_time) AS mx FROM c GROUP BY 1, 2))
SELECT c.change_id, c.app_result_id, c.polymorphic_type, c.modified_time, c.arrived_time
  FROM c JOIN m USING (polymorphic_type, d)
 WHERE m.mark IS NOT NULL AND c.modified_time <= m.mark

-- Patients with more than ``share`` of the feed's rows (replays counted), over the source tables registered as views under their names.
WITH c AS (SELECT patient_id, count(*) AS est_rows FROM result_changes WHERE patient_id IS NOT NULL GROUP BY 1)
SELECT patient_id, CAST(est_rows AS BIGINT) AS est_rows FROM c WHERE est_rows > 0.01 * (SELECT sum(est_rows) FROM c)

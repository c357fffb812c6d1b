-- The k patients with the most readings (ties by patient id), ranked 1..k, over the source tables registered as views under their names.
SELECT CAST(row_number() OVER (ORDER BY readings DESC, patient_id) AS INTEGER) AS rank, patient_id, readings
  FROM (SELECT patient_id, CAST(count(*) AS BIGINT) AS readings FROM app_results
         WHERE patient_id IS NOT NULL GROUP BY 1)
 QUALIFY rank <= 10

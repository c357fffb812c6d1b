-- Per patient: reported sleep ranges, their means, exact and reversed shares, over the source tables registered as views under their names.
WITH r AS (
  SELECT a.patient_id, c.from_value, c.to_value
    FROM app_results a
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_result_id ORDER BY id DESC) AS rn
                          FROM range_app_results) WHERE rn = 1) c ON c.app_result_id = a.id
   WHERE a.content_slug = 'sleep_quality' AND a.patient_id IS NOT NULL
     AND c.from_value IS NOT NULL AND c.to_value IS NOT NULL
)
SELECT patient_id, CAST(count(*) AS BIGINT) AS nights, avg(from_value) AS avg_from, avg(to_value) AS avg_to,
       count_if(from_value = to_value) / count(*) AS exact_share,
       CAST(count_if(from_value > to_value) AS BIGINT) AS reversed
  FROM r GROUP BY 1

-- Stretches longer than ``gap_hours`` with no heart-rate reading, per patient, over the source tables registered as views under their names.
SELECT patient_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
  FROM (SELECT patient_id, lag(created_time) OVER (PARTITION BY patient_id ORDER BY created_time) AS gap_start,
               created_time AS gap_end
          FROM (SELECT DISTINCT patient_id, created_time FROM app_results
                 WHERE content_slug = 'heart_rate' AND patient_id IS NOT NULL))
 WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 7200000000

-- Readings whose last-change time precedes their creation time, over the source tables registered as views under their names.
SELECT id, created_time, modified_time, epoch_us(created_time) - epoch_us(modified_time) AS skew_us
  FROM app_results WHERE modified_time < created_time

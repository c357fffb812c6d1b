-- How late changes reach the feed, per day and operation, over the source tables registered as views under their names.
WITH l AS (SELECT CAST(modified_time AS DATE) AS day, op, epoch_us(arrived_time) - epoch_us(modified_time) AS lat
             FROM (SELECT DISTINCT ON (change_id) * FROM result_changes ORDER BY change_id) f),
r AS (SELECT *, row_number() OVER (PARTITION BY day, op ORDER BY lat) AS pos, count(*) OVER (PARTITION BY day, op) AS n FROM l)
SELECT day, op, CAST(count(*) AS BIGINT) AS changes, CAST(count_if(lat > 3600000000) AS BIGINT) AS late_changes,
       max(lat) AS max_lateness_us, max(CASE WHEN pos = CAST(ceil(n * 0.99) AS BIGINT) THEN lat END) AS p99_lateness_us
  FROM r GROUP BY 1, 2

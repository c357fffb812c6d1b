-- Each captured change exactly once, however often and late it is replayed, over the source tables registered as views under their names.
SELECT * FROM (SELECT DISTINCT ON (change_id) * FROM result_changes ORDER BY change_id) f

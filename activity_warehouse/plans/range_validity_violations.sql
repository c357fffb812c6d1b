-- Range readings that break the rule from_value <= to_value, over the source tables registered as views under their names.
SELECT id, app_result_id, from_value, to_value FROM range_app_results WHERE from_value > to_value

-- Objects rejected whole, with the first failing check.
SELECT object_name, entity, rows, bad_rows, reason, load_timestamp FROM verdicts WHERE status = 'rejected'

-- Per named object: routing, size and outcome.
SELECT object_name, entity, notifications, rows, status, staged_rows, load_timestamp FROM verdicts

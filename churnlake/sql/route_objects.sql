-- Each named object once: its feed and first notification.
SELECT object_name, entity, first_arrival_id, load_timestamp, notifications, generations FROM objects

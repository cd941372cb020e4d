-- What the arrival handler does for each notification.
SELECT n.arrival_id, n.object_name, v.entity,
       CASE WHEN v.entity IS NULL THEN 'skipped' WHEN n.arrival_id <> v.first_arrival_id THEN 'repeat'
            ELSE v.status END AS action,
       CAST(CASE WHEN v.entity IS NOT NULL AND n.arrival_id = v.first_arrival_id AND v.status = 'loaded'
                 THEN v.staged_rows ELSE 0 END AS BIGINT) AS staged_rows
FROM feed_objects n LEFT JOIN verdicts v ON v.object_name = n.object_name

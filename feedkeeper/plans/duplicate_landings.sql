-- Message ids stored in more than one row.
SELECT message_id, any_value(source) AS source, any_value(received_at) AS received_at, count(*) AS copies
FROM crew_feed
GROUP BY message_id
HAVING count(*) > 1

-- Stored rows with at least one byte.
SELECT source, message_id, received_at, value
FROM crew_feed
WHERE octet_length(value) > 0

-- All readers' messages: every stored row once per occurrence.
SELECT source, message_id, received_at, value
FROM crew_feed

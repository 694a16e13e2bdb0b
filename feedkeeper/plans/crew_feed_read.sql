-- Every landed message as stored.
SELECT source, message_id, received_at, value
FROM crew_feed

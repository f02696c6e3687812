-- Copies of a request that arrive at the same time carry the same body, so any one serves.
SELECT request_id, received_at, body FROM ingest_events
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1

WITH {features}, {cursor}
SELECT feed, poll_seq, position, id, timestamp, cursor_ms FROM kept WHERE is_kept

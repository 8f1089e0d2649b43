SELECT * EXCLUDE (feed_id, issued_at) FROM {{list_entries}}

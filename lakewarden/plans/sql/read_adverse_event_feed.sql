SELECT * EXCLUDE (received_at) FROM {{sources/event_records}}

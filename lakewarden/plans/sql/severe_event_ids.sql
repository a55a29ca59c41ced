SELECT file_id, record_pos, event_id FROM {{sources/event_records}} WHERE severity = 'severe'

SELECT * EXCLUDE (received_at) FROM {{sources/claim_records}}

SELECT line_id, kind, status, user_id, business_id FROM load_dump

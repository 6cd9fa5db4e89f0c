-- The last good record of every review, user and business in the dump, and all of its good tips.
SELECT *
FROM load_dump
WHERE status = 'ok'
QUALIFY kind = 'tip'
     OR line_id = max(line_id) OVER (PARTITION BY kind, coalesce(review_id::VARCHAR, user_id, business_id))

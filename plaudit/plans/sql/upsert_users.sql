WITH edits AS (SELECT user_id, name, member_since FROM delivered WHERE kind = 'user' EXCEPT SELECT * FROM users)
SELECT user_id, name, coalesce(name_genders.gender, 2) AS gender, month_end AS member_month,
       enrich_users.gender AS previous_gender, outcome
FROM (
    SELECT *, if(user_id IN (SELECT user_id FROM users), 'updated', 'inserted') AS outcome FROM edits
    UNION ALL SELECT *, 'unchanged' FROM users ANTI JOIN edits USING (user_id)
)
LEFT JOIN name_genders USING (name)
LEFT JOIN calendar ON date = member_since
LEFT JOIN enrich_users USING (user_id)

SELECT user_id, name_key, coalesce(gender, 2) AS gender, month_end AS member_month
FROM users LEFT JOIN name_genders USING (name) LEFT JOIN calendar ON date = member_since

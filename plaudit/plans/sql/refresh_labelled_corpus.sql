WITH moved AS (SELECT business_id, state FROM delivered WHERE kind = 'business'),
rebuilt AS (
    SELECT review_id, normalised AS review, gender, stars
    FROM upsert_reviews
    JOIN upsert_users USING (user_id)
    JOIN (SELECT * FROM moved UNION ALL SELECT * FROM businesses ANTI JOIN moved USING (business_id))
    USING (business_id)
    JOIN country_states USING (state)
    JOIN text_words USING (text)
    WHERE country = 'USA' AND gender < 2
    QUALIFY review_id = min(review_id) OVER (PARTITION BY text)
)
SELECT review_id, if(review_id IN (SELECT review_id FROM labelled_corpus), 'changed', 'added') AS outcome,
       review, gender, stars
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM labelled_corpus)
UNION ALL
SELECT review_id, 'removed', review, gender, stars FROM labelled_corpus ANTI JOIN rebuilt USING (review_id)

-- Every kept token of every word cloud's input, with its place and the term that it counts under.
WITH inputs(cloud, first_key, second_key, text) AS (
    SELECT 'tips', '', 0, text FROM tips
    UNION ALL SELECT 'reviews', '', 0, text FROM reviews
    UNION ALL SELECT 'stars', '', stars, text FROM reviews WHERE stars BETWEEN 1 AND 5
    UNION ALL SELECT 'country_gender', country, gender, review FROM labelled_corpus_by_country
    UNION ALL SELECT 'business', business_id, 0, text FROM reviews JOIN businesses USING (business_id)
    UNION ALL SELECT 'business', business_id, 0, text FROM tips JOIN businesses USING (business_id)
),
runs AS (
    SELECT cloud, first_key, second_key, post, ltrim(unnest(found), '''') AS run,
           generate_subscripts(found, 1) AS run_no
    FROM (SELECT *, row_number() OVER () AS post, regexp_extract_all(lower(text), '[\pL\pN_'']+') AS found FROM inputs)
),
tokens AS (
    SELECT *, regexp_replace(run, '''s$', '') AS token, row_number() OVER (PARTITION BY post ORDER BY run_no) AS place
    FROM runs
    WHERE length(run) >= 2
),
kept AS MATERIALIZED (
    SELECT cloud, first_key, second_key, post, place, token, regexp_extract(token, '^(.*[^s])s$', 1) AS singular
    FROM tokens
    WHERE NOT regexp_full_match(token, '[0-9]+') AND token NOT IN (SELECT lower(word) FROM stop_words)
)
SELECT cloud, first_key, second_key, post, place, coalesce(seen.singular, token) AS term
FROM kept
LEFT JOIN (SELECT DISTINCT cloud, first_key, second_key, token AS singular FROM kept) AS seen
USING (cloud, first_key, second_key, singular)

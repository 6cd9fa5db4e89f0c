WITH in_usa AS (SELECT * FROM all_posts WHERE source = 'reviews' AND country = 'USA'),
steps(step_no, step_name, rows_left) AS (
    SELECT 1, 'all', count(*) FROM reviews
    UNION ALL SELECT 2, 'in_usa', count(*) FROM in_usa
    UNION ALL SELECT 3, 'author_listed', count(gender) FROM in_usa
    UNION ALL SELECT 4, 'gender_known', count(*) FROM in_usa WHERE gender < 2
    UNION ALL SELECT 5, 'has_text', count(word_count) FROM in_usa WHERE gender < 2
    UNION ALL SELECT 6, 'distinct_text', count(*) FROM labelled_corpus
    UNION ALL SELECT 7, 'rated', count(*) FROM labelled_corpus WHERE stars BETWEEN 1 AND 5
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_dropped FROM steps

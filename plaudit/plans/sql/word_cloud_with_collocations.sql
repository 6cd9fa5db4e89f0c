WITH uses AS (SELECT * FROM cloud_terms WHERE cloud = 'reviews'),
terms AS (SELECT term, count(*) AS uses FROM uses GROUP BY ALL),
pairs AS (
    SELECT a.term AS first_term, b.term AS second_term, count(*) AS together
    FROM uses AS a JOIN uses AS b ON a.post = b.post AND a.place + 1 = b.place
    GROUP BY ALL
),
collocations AS (
    SELECT pairs.*
    FROM pairs JOIN terms AS a ON a.term = first_term JOIN terms AS b ON b.term = second_term
    WHERE (together - 5) * ((SELECT count(*) FROM terms) + (SELECT count(*) FROM pairs)) > 10 * a.uses * b.uses
),
entries AS (
    SELECT term, uses FROM terms
    UNION ALL SELECT first_term || ' ' || second_term, together FROM collocations
    UNION ALL SELECT unnest([first_term, second_term]), -together FROM collocations
)
SELECT term, sum(uses)::BIGINT AS occurrences,
       (row_number() OVER (ORDER BY occurrences DESC, term))::INTEGER AS term_rank,
       occurrences / max(occurrences) OVER () AS weight
FROM entries
GROUP BY term
HAVING occurrences > 0
QUALIFY term_rank <= 200

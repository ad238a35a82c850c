-- Most frequent adjacent non-stop word pair per rating, ties to the smallest pair.
WITH t AS (
    SELECT star_rating,
           list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'), lambda x: x <> '') AS w
    FROM product_reviews
    WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL
),
p AS (SELECT star_rating, w, generate_subscripts(w, 1) AS i FROM t),
pairs AS (
    SELECT star_rating, w[i] AS first_word, w[i + 1] AS second_word FROM p WHERE i < len(w)
),
counts AS (
    SELECT star_rating, first_word, second_word, count(*) AS bigram_count
    FROM pairs
    WHERE first_word NOT IN (SELECT word FROM stop_words)
      AND second_word NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY star_rating
                                 ORDER BY bigram_count DESC, first_word, second_word) AS rn
    FROM counts
)
SELECT star_rating, first_word, second_word, bigram_count FROM ranked WHERE rn = 1

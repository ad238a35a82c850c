-- Body length in words per rating: count, min, max, mean.
WITH l AS (
    SELECT star_rating,
           len(list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'), lambda x: x <> '')) AS n
    FROM product_reviews
    WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL
)
SELECT star_rating, count(*) AS review_count, CAST(min(n) AS BIGINT) AS min_words,
       CAST(max(n) AS BIGINT) AS max_words, avg(n) AS avg_words
FROM l GROUP BY star_rating

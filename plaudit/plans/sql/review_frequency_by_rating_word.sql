-- Number of reviews per rating whose body uses each non-stop word.
WITH w AS (
    SELECT DISTINCT rid, star_rating, word FROM (
        SELECT row_number() OVER () AS rid, star_rating,
               unnest(list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'),
                                  lambda x: x <> '')) AS word
        FROM product_reviews
        WHERE star_rating BETWEEN 1 AND 5 AND review_body IS NOT NULL)
)
SELECT star_rating, word, count(*) AS review_count
FROM w WHERE word <> 'review_body' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY star_rating, word

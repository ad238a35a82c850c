-- Positioned lower-case body words of every review, no stop-word removal.
WITH t AS (
    SELECT review_id, star_rating,
           list_filter(regexp_split_to_array(lower(review_body), '[ .,?!;:()\[\]{}'']'), lambda x: x <> '') AS w
    FROM product_reviews WHERE review_body IS NOT NULL
)
SELECT review_id, star_rating, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM t

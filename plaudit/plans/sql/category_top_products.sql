-- Ten most reviewed product ids per category, ties by product id.
WITH per_product AS (
    SELECT product_category, product_id, count(*) AS review_count, avg(star_rating) AS avg_rating
    FROM product_reviews WHERE product_category IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_category
                                 ORDER BY review_count DESC, product_id) AS rank
    FROM per_product
)
SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, review_count, avg_rating
FROM ranked WHERE rank <= 10

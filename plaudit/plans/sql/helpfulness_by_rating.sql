-- Helpful and total votes per star rating 1-5.
SELECT star_rating, count(*) AS review_count,
       CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS total_votes,
       CASE WHEN coalesce(sum(total_votes), 0) <> 0
            THEN coalesce(sum(helpful_votes), 0) / sum(total_votes) END AS helpful_ratio
FROM product_reviews WHERE star_rating BETWEEN 1 AND 5 GROUP BY star_rating

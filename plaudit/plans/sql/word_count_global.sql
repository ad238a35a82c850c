-- Every single-space-separated token of verified bodies, case kept, empty tokens too.
SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(review_body, ' ')) AS word
      FROM product_reviews WHERE verified_purchase = 'Y' AND review_body IS NOT NULL)
GROUP BY word

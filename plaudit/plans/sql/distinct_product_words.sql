-- Distinct (product title, keyword) pairs.
SELECT DISTINCT product_title, word
FROM (SELECT product_title, unnest(list_filter(list_concat(coalesce(string_split(lower(review_headline), ' '), []), coalesce(string_split(lower(review_body), ' '), [])), lambda x: length(x) >= 5 AND NOT list_contains(string_split(lower(product_title), ' '), x))) AS word
      FROM product_reviews WHERE verified_purchase = 'Y' AND product_title IS NOT NULL)

-- Per verified review: long headline-then-body words absent from the title, in order.
SELECT review_id, product_title,
       list_filter(list_concat(coalesce(string_split(lower(review_headline), ' '), []), coalesce(string_split(lower(review_body), ' '), [])), lambda x: length(x) >= 5 AND NOT list_contains(string_split(lower(product_title), ' '), x)) AS words
FROM product_reviews WHERE verified_purchase = 'Y' AND product_title IS NOT NULL

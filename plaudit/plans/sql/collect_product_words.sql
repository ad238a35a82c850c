-- Per product title, every keyword of all its verified rows, sorted, repeats kept.
SELECT product_title, list_sort(flatten(list(words))) AS words
FROM (SELECT product_title, list_filter(list_concat(coalesce(string_split(lower(review_headline), ' '), []), coalesce(string_split(lower(review_body), ' '), [])), lambda x: length(x) >= 5 AND NOT list_contains(string_split(lower(product_title), ' '), x)) AS words
      FROM product_reviews WHERE verified_purchase = 'Y' AND product_title IS NOT NULL)
GROUP BY product_title

-- One most frequent keyword per product title from raw TSV lines, ties to the smallest word.
WITH __TSV_REVIEWS__,
counts AS (
    SELECT product_title, word, count(*) AS word_count
    FROM (SELECT product_title,
                 unnest(list_filter(list_concat(coalesce(string_split(lower(review_headline), ' '), []),
                                                coalesce(string_split(lower(review_body), ' '), [])),
                                    lambda x: length(x) >= 5
                                        AND NOT list_contains(string_split(lower(product_title), ' '), x))) AS word
          FROM tsv_reviews WHERE verified_purchase = 'Y' AND product_title IS NOT NULL)
    GROUP BY product_title, word
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_title ORDER BY word_count DESC, word) AS rn
    FROM counts
)
SELECT product_title, word, word_count FROM ranked WHERE rn = 1

-- Twenty most frequent space-separated tokens of verified bodies from raw TSV lines.
WITH __TSV_REVIEWS__,
counts AS (
    SELECT word, count(*) AS word_count
    FROM (SELECT unnest(string_split(review_body, ' ')) AS word
          FROM tsv_reviews WHERE verified_purchase = 'Y' AND review_body IS NOT NULL)
    GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM counts ORDER BY word_count DESC, word LIMIT 20

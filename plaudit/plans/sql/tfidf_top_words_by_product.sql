-- Three highest tf * ln(n / df) keywords per product title.
WITH counts AS (
    SELECT product_title, word, count(*) AS tf
    FROM (SELECT product_title, unnest(list_filter(list_concat(coalesce(string_split(lower(review_headline), ' '), []), coalesce(string_split(lower(review_body), ' '), [])), lambda x: length(x) >= 5 AND NOT list_contains(string_split(lower(product_title), ' '), x))) AS word
          FROM product_reviews WHERE verified_purchase = 'Y' AND product_title IS NOT NULL)
    GROUP BY product_title, word
),
df AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
n AS (SELECT count(DISTINCT product_title) AS n FROM counts),
scored AS (
    SELECT c.product_title, c.word, c.tf * ln(n.n / d.df) AS score
    FROM counts c JOIN df d ON d.word = c.word, n
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_title ORDER BY score DESC, word) AS rank
    FROM scored
)
SELECT product_title, CAST(rank AS INTEGER) AS rank, word, score FROM ranked WHERE rank <= 3

WITH titles AS (
  SELECT product_title AS title, lower(product_title) AS name,
         regexp_replace(product_title, '[^0-9]', '', 'g') AS digits, count(*) AS reviews
  FROM product_reviews WHERE product_title IS NOT NULL GROUP BY product_title
), pairs AS (
  SELECT a.title AS title_a, b.title AS title_b, levenshtein(a.name, b.name) AS edits,
         a.reviews AS reviews_a, b.reviews AS reviews_b, least(length(a.name), length(b.name)) AS shorter
  FROM titles a JOIN titles b
    ON a.title < b.title AND a.digits = b.digits AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT title_a, title_b, edits, reviews_a, reviews_b FROM pairs WHERE edits <= 2 AND 10 * edits <= shorter

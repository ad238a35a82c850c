WITH active AS (
  SELECT DISTINCT customer_id, year(review_date) AS y FROM product_reviews WHERE review_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(y) AS cohort_year FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year
), grid AS (
  SELECT s.cohort_year, s.cohort_size, unnest(range(s.cohort_year, (SELECT max(y) + 1 FROM active))) AS y FROM sizes s
)
SELECT g.cohort_year, g.y - g.cohort_year AS years_since, g.cohort_size,
       count(a.customer_id) AS active_reviewers,
       count(a.customer_id) / g.cohort_size AS retention
FROM grid g
LEFT JOIN (active a JOIN cohorts c ON a.customer_id = c.customer_id) ON c.cohort_year = g.cohort_year AND a.y = g.y
GROUP BY g.cohort_year, g.y, g.cohort_size

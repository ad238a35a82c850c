-- Review ids in two or more rows, with the number of distinct row versions.
WITH versions AS (
    SELECT *, count(*) AS n FROM product_reviews GROUP BY ALL
)
SELECT review_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions
FROM versions GROUP BY review_id HAVING sum(n) >= 2

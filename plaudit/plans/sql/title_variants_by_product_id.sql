-- Product ids with two or more distinct non-NULL titles, titles sorted.
SELECT product_id, count(*) AS title_count, list_sort(list(product_title)) AS titles
FROM (SELECT DISTINCT product_id, product_title FROM product_reviews WHERE product_title IS NOT NULL)
GROUP BY product_id HAVING count(*) >= 2

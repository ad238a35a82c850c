-- Distinct review rows, all columns compared, NULLs equal.
SELECT DISTINCT * FROM product_reviews

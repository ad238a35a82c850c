-- same result as: product_rating_stats

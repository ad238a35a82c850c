-- same result as: column_min_max

-- same result as: product_review_report_typed

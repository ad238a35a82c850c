-- same result as: top_word_by_rating_typed

"""Catalog of the batch jobs by name, for the command line and for tests.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
produce files write them under a fresh folder of the shared storage.
"""

from __future__ import annotations

from plaudit.plans import approx, history, insights, models, numeric, profiles, quality, rating_words, report, reviewers
from plaudit.streaming import jobs as streaming

JOBS = {
    "product_review_report": report.product_review_report_job,
    "product_review_report_from_files": report.product_review_report_from_files,
    "product_review_report_typed": report.product_review_report_typed_job,
    "product_review_report_by_marketplace": report.product_review_report_by_marketplace_job,
    "product_review_counts": report.product_review_counts_job,
    "product_rating_stats": report.product_rating_stats_job,
    "word_count_by_product": report.word_count_by_product_job,
    "review_keywords": report.review_keywords_job,
    "collect_product_words": report.collect_product_words_job,
    "product_word_histogram": report.product_word_histogram_job,
    "distinct_product_words": report.distinct_product_words_job,
    "modal_word_by_product": report.modal_word_by_product_job,
    "tfidf_top_words_by_product": report.tfidf_top_words_by_product_job,
    "word_count_by_rating": rating_words.word_count_by_rating_job,
    "top_word_by_rating": rating_words.top_word_by_rating_job,
    "argmax_word_by_rating": rating_words.argmax_word_by_rating_job,
    "top_word_by_rating_typed": rating_words.top_word_by_rating_typed_job,
    "split_by_rating_word_count": rating_words.split_by_rating_word_count_job,
    "write_reviews_by_rating": rating_words.write_reviews_by_rating_job,
    "top_word_by_category_rating": rating_words.top_word_by_category_rating_job,
    "review_frequency_by_rating_word": rating_words.review_frequency_by_rating_word_job,
    "word_rating_association": rating_words.word_rating_association_job,
    "top_bigram_by_rating": rating_words.top_bigram_by_rating_job,
    "review_length_stats_by_rating": rating_words.review_length_stats_by_rating_job,
    "review_tokens": rating_words.review_tokens_job,
    "word_count_global": rating_words.word_count_global_job,
    "top_words_global": rating_words.top_words_global_job,
    "column_min_max": numeric.column_min_max_job,
    "numeric_cells": numeric.numeric_cells_job,
    "column_summary_stats": numeric.column_summary_stats_job,
    "approx_column_quantiles": numeric.approx_column_quantiles_job,
    "category_rating_stats": profiles.category_rating_stats_job,
    "rating_distribution_by_product": profiles.rating_distribution_by_product_job,
    "helpfulness_by_rating": profiles.helpfulness_by_rating_job,
    "monthly_product_rating_trend": profiles.monthly_product_rating_trend_job,
    "rolling_product_rating_90d": profiles.rolling_product_rating_90d_job,
    "customer_review_activity": profiles.customer_review_activity_job,
    "marketplace_year_summary": profiles.marketplace_year_summary_job,
    "category_top_products": profiles.category_top_products_job,
    "customer_rating_deviation": profiles.customer_rating_deviation_job,
    "verified_rating_gap_by_product": profiles.verified_rating_gap_by_product_job,
    "review_tsv_ingest": quality.review_tsv_ingest_job,
    "review_tsv_validation_summary": quality.review_tsv_validation_summary_job,
    "typed_review_rows": quality.typed_review_rows_job,
    "review_latest_by_id": quality.review_latest_by_id_job,
    "dedup_reviews": quality.dedup_reviews_job,
    "duplicate_review_ids": quality.duplicate_review_ids_job,
    "column_null_profile": quality.column_null_profile_job,
    "title_variants_by_product_id": quality.title_variants_by_product_id_job,
    "approx_distinct_customers_by_product": approx.approx_distinct_customers_by_product_job,
    "approx_top_words_by_rating": approx.approx_top_words_by_rating_job,
    "approx_vocabulary_size_by_rating": approx.approx_vocabulary_size_by_rating_job,
    "approx_vote_quantiles_by_category": approx.approx_vote_quantiles_by_category_job,
    "stratified_review_sample": approx.stratified_review_sample_job,
    "customer_product_components": approx.customer_product_components_job,
    "product_co_review_rank": approx.product_co_review_rank_job,
    "praise_and_complaint_words_by_product": insights.praise_and_complaint_words_by_product_job,
    "product_rating_turning_points": insights.product_rating_turning_points_job,
    "review_sessions_by_customer": history.review_sessions_by_customer_job,
    "review_version_history": history.review_version_history_job,
    "customer_product_recommendations": reviewers.customer_product_recommendations_job,
    "fair_product_ratings": reviewers.fair_product_ratings_job,
    "product_bundles": reviewers.product_bundles_job,
    "reviewer_rings": reviewers.reviewer_rings_job,
    "rating_before_review": reviewers.rating_before_review_job,
    "reviewer_retention": reviewers.reviewer_retention_job,
    "category_paths_by_customer": reviewers.category_paths_by_customer_job,
    "representative_reviews": insights.representative_reviews_job,
    "word_bursts": insights.word_bursts_job,
    "product_title_matches": insights.product_title_matches_job,
    "review_phrases_by_product": insights.review_phrases_by_product_job,
    "product_catalogue": insights.product_catalogue_job,
    "product_review_forecast": insights.product_review_forecast_job,
    "streaming_review_ingest": streaming.streaming_review_ingest_job,
    "streaming_word_count_by_rating": streaming.streaming_word_count_by_rating_job,
    "streaming_top_word_by_rating": streaming.streaming_top_word_by_rating_job,
    "streaming_product_stats_upsert": streaming.streaming_product_stats_upsert_job,
    "streaming_dedup_reviews": streaming.streaming_dedup_reviews_job,
    "streaming_daily_rating_windows": streaming.streaming_daily_rating_windows_job,
    "streaming_product_review_report": streaming.streaming_product_review_report_job,
    "streaming_column_min_max": streaming.streaming_column_min_max_job,
    "rating_classifier_from_text": models.rating_classifier_from_text_job,
    "helpfulness_classifier": models.helpfulness_classifier_job,
    "review_topic_model": models.review_topic_model_job,
    "word_embeddings": models.word_embeddings_job,
    "review_kmeans_clusters": models.review_kmeans_clusters_job,
    "near_duplicate_review_groups": models.near_duplicate_review_groups_job,
}

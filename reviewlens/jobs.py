"""Every named job of the library, by name.

Used by the command line (``python -m reviewlens``) and the test suite.
Each value is a function of (spark, data_dir) returning a DataFrame.
"""

from reviewlens.plans import activity, catalog, columns, correlation, discovery, features, insights, loading, quality, streams, terms

JOBS = {
    # price and review length
    "avg_review_length": correlation.avg_review_length,
    "price_length_correlation": correlation.price_length_correlation,
    "price_length_correlation_nonnull": correlation.price_length_correlation_nonnull,
    "price_length_correlation_by_category": correlation.price_length_correlation_by_category,
    "group_avg": correlation.group_avg,
    "moment_sums": correlation.moment_sums,
    "pearson_from_moments": correlation.pearson_from_moments,
    "arithmetic": correlation.arithmetic,
    "corr": correlation.corr,
    "join_on_expression": correlation.join_on_expression,
    # words and exact TF-IDF
    "tokenize_words": terms.tokenize_words,
    "term_counts": terms.term_counts,
    "term_frequency": terms.term_frequency,
    "inverse_document_frequency": terms.inverse_document_frequency,
    "distinct_pairs": terms.distinct_pairs,
    "count_distinct": terms.count_distinct,
    "window_partition_sum": terms.window_partition_sum,
    "window_partition_count": terms.window_partition_count,
    "log_ratio": terms.log_ratio,
    "join_multi_key": terms.join_multi_key,
    "exact_tfidf": terms.exact_tfidf,
    "top_k": terms.top_k,
    "top_terms_by_tf": terms.top_terms_by_tf,
    "top_terms_by_idf": terms.top_terms_by_idf,
    "top_terms_per_product": terms.top_terms_per_product,
    "sort_desc": terms.sort_desc,
    "corpus_statistics": terms.corpus_statistics,
    "concat_reviews": terms.concat_reviews,
    "split_regex": terms.split_regex,
    # row-level jobs
    "row_count": columns.row_count,
    "limit_rows": columns.limit_rows,
    "drop_columns": columns.drop_columns,
    "select_alias": columns.select_alias,
    "rename_columns": columns.rename_columns,
    "derive_column": columns.derive_column,
    "fill_nulls": columns.fill_nulls,
    "drop_nulls": columns.drop_nulls,
    "filter_compare": columns.filter_compare,
    "filter_not_null": columns.filter_not_null,
    "word_count": columns.word_count,
    "string_length": columns.string_length,
    "lower_trim": columns.lower_trim,
    "cast_numeric": columns.cast_numeric,
    "explode_array": columns.explode_array,
    "join_one_to_many": columns.join_one_to_many,
    "row_map": columns.row_map,
    "inline_table": columns.inline_table,
    "approx_distinct_products": columns.approx_distinct_products,
    # data quality
    "dedupe_reviews": quality.dedupe_reviews,
    "orphan_reviews": quality.orphan_reviews,
    "metadata_key_conflicts": quality.metadata_key_conflicts,
    # hashed TF-IDF
    "ml_tokenizer": features.ml_tokenizer,
    "ml_hashing_tf": features.ml_hashing_tf,
    "ml_idf": features.ml_idf,
    "hashed_tfidf": features.hashed_tfidf,
    "ml_fit_and_apply": features.ml_fit_and_apply,
    # loading, extracts and serving copies
    "load_reviews_table": loading.load_reviews_table,
    "load_metadata_table": loading.load_metadata_table,
    "csv_scan": loading.csv_scan,
    "json_scan": loading.json_scan,
    "json_lenient_scan": loading.json_lenient_scan,
    "review_text_extract": loading.review_text_extract,
    "export_reviews_to_database": loading.export_reviews_to_database,
    "export_metadata_to_document_store": loading.export_metadata_to_document_store,
    # learning
    "review_rating_classifier": features.review_rating_classifier,
    # streaming
    "stream_load_reviews": streams.stream_load_reviews,
    "stream_avg_review_length": streams.stream_avg_review_length,
    "stream_price_length_correlation": streams.stream_price_length_correlation,
    "stream_document_frequency": streams.stream_document_frequency,
    "stream_top_terms_per_product": streams.stream_top_terms_per_product,
    "stream_dedupe_reviews": streams.stream_dedupe_reviews,
    "stream_daily_review_counts": streams.stream_daily_review_counts,
    # further reports
    "helpfulness_by_product": insights.helpfulness_by_product,
    "reviewer_activity": insights.reviewer_activity,
    "monthly_rating_trend": insights.monthly_rating_trend,
    "related_product_coverage": insights.related_product_coverage,
    "review_length_by_rating": insights.review_length_by_rating,
    "price_band_summary": insights.price_band_summary,
    "reviewer_rating_bias": insights.reviewer_rating_bias,
    # catalog and product pages
    "refresh_product_catalog": catalog.refresh_product_catalog,
    "product_page_table": catalog.product_page_table,
    "also_reviewed_products": catalog.also_reviewed_products,
    "also_bought_importance": catalog.also_bought_importance,
    "category_path_summary": catalog.category_path_summary,
    "review_bursts": activity.review_bursts,
    "reviewers_by_period": activity.reviewers_by_period,
    "search_reviews": discovery.search_reviews,
    "recommend_products": discovery.recommend_products,
}

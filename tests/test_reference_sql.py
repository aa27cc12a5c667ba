"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import pytest

from sylva.jobs import landing, lines, models, reviews, streams, trees, weather
from tests.compare import diff, duckdb_connection, rows_of_duckdb, rows_of_spark

PAIRS = {
    "parse_review_lines": (lines.parse_review_lines, lines.PARSE_REVIEW_LINES_SQL),
    "filter_header_lines": (lines.filter_header_lines, lines.FILTER_HEADER_LINES_SQL),
    "encode_review_lines": (lines.encode_review_lines, lines.ENCODE_REVIEW_LINES_SQL),
    "malformed_line_report": (lines.malformed_line_report, lines.MALFORMED_LINE_REPORT_SQL),
    "ingest_review_rows": (landing.ingest_review_rows, landing.INGEST_REVIEW_ROWS_SQL),
    "upsert_current_reviews": (landing.upsert_current_reviews, landing.UPSERT_CURRENT_REVIEWS_SQL),
    "export_features_tsv": (landing.export_features_tsv, landing.EXPORT_FEATURES_TSV_SQL),
    "dedupe_review_rows": (reviews.dedupe_review_rows, reviews.DEDUPE_REVIEW_ROWS_SQL),
    "select_columns": (reviews.select_columns, reviews.SELECT_COLUMNS_SQL),
    "filter_branch": (reviews.filter_branch, reviews.FILTER_BRANCH_SQL),
    "featurize_reviews": (reviews.featurize_reviews, reviews.FEATURIZE_REVIEWS_SQL),
    "featurize_no_rating": (reviews.featurize_no_rating, reviews.FEATURIZE_NO_RATING_SQL),
    "extract_attributes": (reviews.extract_attributes, reviews.EXTRACT_ATTRIBUTES_SQL),
    "preview_rows": (reviews.preview_rows, reviews.PREVIEW_ROWS_SQL),
    "keyed_train_test_split": (reviews.keyed_train_test_split, reviews.KEYED_TRAIN_TEST_SPLIT_SQL),
    "label_helpful_ratio": (reviews.label_helpful_ratio, reviews.LABEL_HELPFUL_RATIO_SQL),
    "clean_star_rating": (reviews.clean_star_rating, reviews.CLEAN_STAR_RATING_SQL),
    "flag_helpful_votes": (reviews.flag_helpful_votes, reviews.FLAG_HELPFUL_VOTES_SQL),
    "flag_yes": (reviews.flag_yes, reviews.FLAG_YES_SQL),
    "bucket_word_count": (reviews.bucket_word_count, reviews.BUCKET_WORD_COUNT_SQL),
    "encode_rating": (reviews.encode_rating, reviews.ENCODE_RATING_SQL),
    "encode_helpful": (reviews.encode_helpful, reviews.ENCODE_HELPFUL_SQL),
    "encode_yes_no": (reviews.encode_yes_no, reviews.ENCODE_YES_NO_SQL),
    "bucket_char_length": (reviews.bucket_char_length, reviews.BUCKET_CHAR_LENGTH_SQL),
    "row_count": (reviews.row_count, reviews.ROW_COUNT_SQL),
    "value_counts": (reviews.value_counts, reviews.VALUE_COUNTS_SQL),
    "contingency_counts": (reviews.contingency_counts, reviews.CONTINGENCY_COUNTS_SQL),
    "entropy": (reviews.entropy, reviews.ENTROPY_SQL),
    "entropy_terms": (reviews.entropy_terms, reviews.ENTROPY_TERMS_SQL),
    "conditional_entropy": (reviews.conditional_entropy, reviews.CONDITIONAL_ENTROPY_SQL),
    "information_gain": (reviews.information_gain, reviews.INFORMATION_GAIN_SQL),
    "best_attribute": (reviews.best_attribute, reviews.BEST_ATTRIBUTE_SQL),
    "information_gain_current_reviews": (reviews.information_gain_current_reviews, reviews.INFORMATION_GAIN_CURRENT_REVIEWS_SQL),
    "majority_label": (reviews.majority_label, reviews.MAJORITY_LABEL_SQL),
    "expand_branches": (reviews.expand_branches, reviews.EXPAND_BRANCHES_SQL),
    "stop_test": (reviews.stop_test, reviews.STOP_TEST_SQL),
    "entropy_by_category": (reviews.entropy_by_category, reviews.ENTROPY_BY_CATEGORY_SQL),
    "information_gain_by_category": (reviews.information_gain_by_category, reviews.INFORMATION_GAIN_BY_CATEGORY_SQL),
    "class_balance_by_category": (reviews.class_balance_by_category, reviews.CLASS_BALANCE_BY_CATEGORY_SQL),
    "missing_value_report": (reviews.missing_value_report, reviews.MISSING_VALUE_REPORT_SQL),
    "body_length_quartiles": (reviews.body_length_quartiles, reviews.BODY_LENGTH_QUARTILES_SQL),
    "quartile_length_buckets": (reviews.quartile_length_buckets, reviews.QUARTILE_LENGTH_BUCKETS_SQL),
    "weather_information_gain": (weather.weather_information_gain, weather.WEATHER_INFORMATION_GAIN_SQL),
    "infer_domains": (weather.infer_domains, weather.INFER_DOMAINS_SQL),
    "unseen_value_report": (weather.unseen_value_report, weather.UNSEEN_VALUE_REPORT_SQL),
    "train_review_tree": (trees.train_review_tree, trees.TRAIN_REVIEW_TREE_SQL),
    "train_review_tree_declared_order": (trees.train_review_tree_declared_order, trees.TRAIN_REVIEW_TREE_DECLARED_ORDER_SQL),
    "train_review_tree_min_rows": (trees.train_review_tree_min_rows, trees.TRAIN_REVIEW_TREE_MIN_ROWS_SQL),
    "train_review_tree_no_rating": (trees.train_review_tree_no_rating, trees.TRAIN_REVIEW_TREE_NO_RATING_SQL),
    "train_review_tree_with_category": (trees.train_review_tree_with_category, trees.TRAIN_REVIEW_TREE_WITH_CATEGORY_SQL),
    "train_trees_per_category": (trees.train_trees_per_category, trees.TRAIN_TREES_PER_CATEGORY_SQL),
    "train_weather_tree": (trees.train_weather_tree, trees.TRAIN_WEATHER_TREE_SQL),
    "train_weather_tree_declared_order": (trees.train_weather_tree_declared_order, trees.TRAIN_WEATHER_TREE_DECLARED_ORDER_SQL),
    "grow_tree_one_level": (trees.grow_tree_one_level, trees.GROW_TREE_ONE_LEVEL_SQL),
    "resume_review_tree_training": (trees.resume_review_tree_training, trees.RESUME_REVIEW_TREE_TRAINING_SQL),
    "evaluate_review_tree": (trees.evaluate_review_tree, trees.EVALUATE_REVIEW_TREE_SQL),
    "compare_tree_predictions": (trees.compare_tree_predictions, trees.COMPARE_TREE_PREDICTIONS_SQL),
    "confusion_matrix_by_category": (trees.confusion_matrix_by_category, trees.CONFUSION_MATRIX_BY_CATEGORY_SQL),
    "tree_accuracy_by_depth": (trees.tree_accuracy_by_depth, trees.TREE_ACCURACY_BY_DEPTH_SQL),
    "category_tree_accuracy_by_depth": (trees.category_tree_accuracy_by_depth, trees.CATEGORY_TREE_ACCURACY_BY_DEPTH_SQL),
    "predict_reviews_with_trained_tree": (trees.predict_reviews_with_trained_tree, trees.PREDICT_REVIEWS_WITH_TRAINED_TREE_SQL),
    "tree_summary": (models.tree_summary, models.TREE_SUMMARY_SQL),
    "tree_rules": (models.tree_rules, models.TREE_RULES_SQL),
    "validate_tree_model": (models.validate_tree_model, models.VALIDATE_TREE_MODEL_SQL),
    "route_rows_to_leaves": (models.route_rows_to_leaves, models.ROUTE_ROWS_TO_LEAVES_SQL),
    "leaf_coverage": (models.leaf_coverage, models.LEAF_COVERAGE_SQL),
    "node_statistics": (models.node_statistics, models.NODE_STATISTICS_SQL),
    "score_reviews_with_saved_tree": (models.score_reviews_with_saved_tree, models.SCORE_REVIEWS_WITH_SAVED_TREE_SQL),
    "score_weather_with_saved_tree": (models.score_weather_with_saved_tree, models.SCORE_WEATHER_WITH_SAVED_TREE_SQL),
    "stream_ingest_reviews": (streams.stream_ingest_reviews, streams.STREAM_INGEST_REVIEWS_SQL),
    "stream_value_counts": (streams.stream_value_counts, reviews.VALUE_COUNTS_SQL),
    "stream_class_counts": (streams.stream_class_counts, streams.STREAM_CLASS_COUNTS_SQL),
    "stream_category_class_counts": (streams.stream_category_class_counts, streams.STREAM_CATEGORY_CLASS_COUNTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os

    folder = os.path.join(data_root, request.param)
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, tables, name):
    folder, con = tables
    job, sql = PAIRS[name]
    got = rows_of_spark(job(spark, folder), 6)
    want = rows_of_duckdb(con, sql, 6)
    assert got == want, diff(got, want)

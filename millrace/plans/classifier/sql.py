"""Reference SQL for testing the feature vector job, the only classifier result expressible in SQL."""

FEATURE_VECTORS = """
SELECT sample_id, sample_set, [feature_1, feature_2] AS features, label
FROM model_samples WHERE isfinite(feature_1) AND isfinite(feature_2)"""

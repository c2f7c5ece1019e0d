"""riskweave: account-risk features, models and score blending on Spark.

Operation and payment logs become per-user behavioural, categorical,
geographic and shared-identifier graph features; boosted-tree models are
trained and cross-validated on Spark, evaluated by detection at very
low false-positive rates, and their scores blended.
"""

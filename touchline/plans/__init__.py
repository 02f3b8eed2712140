"""Composite jobs: processing, feature engineering, training, scoring."""

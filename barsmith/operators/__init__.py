"""Lazy DataFrame operators: cleaning, merging, roll-ups, quality checks,
features, datasets, evaluation, models and monitoring."""

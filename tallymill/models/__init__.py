"""Summaries and fitted models: sketches, regressions, a classifier and a topic model."""

"""Boosted regression trees on Spark's own distributed tree learner."""

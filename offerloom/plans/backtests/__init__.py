"""Backtests that measure how many of the next month's conversions each recommender's offers would have covered."""

"""Feature preparation: selection, imputation, outlier capping, scaling and weighting of snapshot columns."""

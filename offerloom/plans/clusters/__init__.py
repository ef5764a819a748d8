"""Customer segmentation: k-means clustering, cluster mapping and profiling."""

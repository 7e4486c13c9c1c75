"""Machine learning models. All data passes run in Spark; only coefficients and centroids are collected."""

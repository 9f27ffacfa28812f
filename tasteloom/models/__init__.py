"""Model training and tuning: least squares, pairwise ranking, biases and content-based vectors."""

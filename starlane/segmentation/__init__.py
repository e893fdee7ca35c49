"""Customer segmentation: feature scaling, K-Means fitting, evaluation metrics and reports."""

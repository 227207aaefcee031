"""User segmentation using k-means clustering on activity features."""

"""Prediction and segmentation models, trained on the cluster with Spark ML."""

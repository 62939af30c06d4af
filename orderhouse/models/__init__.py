"""Forecasting and segmentation models trained on the fact table with Spark MLlib."""

"""Modeling jobs: forecasting, stockout risk, segmentation and product line classification."""

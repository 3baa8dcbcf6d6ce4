"""Machine learning models for segmentation, scoring, classification and forecasting."""

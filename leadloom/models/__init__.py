"""Statistical and ML models for scoring, segmentation, recommendations, forecasting, lift and budget planning."""

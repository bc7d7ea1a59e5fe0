"""Models trained on warehouse data for risk scoring, forecasting, segmentation and recommendations."""

"""Models trained on warehouse data: risk scoring, segmentation, forecasting and anomaly detection."""

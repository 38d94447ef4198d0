"""Event models: clustering, classification, risk scoring, forecasting and anomaly detection."""

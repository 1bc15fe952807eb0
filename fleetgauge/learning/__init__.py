"""Models trained on telemetry: load profiles, failure risk, forecasts and daily anomalies."""

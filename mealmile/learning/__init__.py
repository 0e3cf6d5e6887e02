"""Machine learning models: effect estimation, prediction, forecasting and zone clustering."""

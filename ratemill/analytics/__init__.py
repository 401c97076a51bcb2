"""Exchange-rate analytics: time series, daily metrics and co-movement."""

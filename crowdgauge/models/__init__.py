"""Occupancy time series models: forecasts, daily profiles, place clusters and robust regression."""

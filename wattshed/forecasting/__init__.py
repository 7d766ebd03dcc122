"""Backtesting, evaluation metrics and forecasting models for market time series."""

"""Forecasting models, fitted and applied to every series of a table."""

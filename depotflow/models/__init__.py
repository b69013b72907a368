"""Estimation and forecasting models. Each is fitted by aggregating over all rows, without sampling."""

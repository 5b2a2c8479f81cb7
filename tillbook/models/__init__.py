"""Forecasting and scoring models. Rows are aggregated on the executors; only model parameters reach the driver."""

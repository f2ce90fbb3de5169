"""Prediction, forecasting and scoring models trained on workflow history."""

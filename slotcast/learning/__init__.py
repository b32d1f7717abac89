"""Lightweight models trained on forecasts: bias correction, imputation, climate clustering and outlier scoring."""

"""Forecast scoring, model selection and the holdout sweep."""

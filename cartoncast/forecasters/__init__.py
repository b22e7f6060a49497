"""Forecasting models.

A forecaster takes ``training_histories`` and the settings, and returns the vintage columns together with
``holdout_weeks``. Use ``registry.register_forecaster`` to add a candidate for model selection.
"""

"""What-if studies of the forecasting methodology."""

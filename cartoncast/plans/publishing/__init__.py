"""Base demand and the outputs published for buyers and dashboards."""

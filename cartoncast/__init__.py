"""Weekly SKU demand forecasting on Apache Spark."""

from cartoncast.settings import Settings
from cartoncast.sources.inputs import Inputs
from cartoncast.sources.warehouse import Warehouse

__all__ = ["Inputs", "Settings", "Warehouse"]

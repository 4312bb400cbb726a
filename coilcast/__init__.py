"""Forecast many multivariate time series at once on Spark, with one small LSTM per series."""

import sys

from pyspark import cloudpickle

from coilcast.operators.panel import Panel
from coilcast.settings import Cadence, ForecastConfig, SeriesSpec

__all__ = ["Cadence", "ForecastConfig", "Panel", "SeriesSpec"]

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

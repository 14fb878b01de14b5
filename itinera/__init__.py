"""Itinera: regional mobility, population and health data, integrated and analysed on Spark."""

__version__ = "0.2.0"

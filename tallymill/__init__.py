"""Word counts and quasi-Monte Carlo area estimates on Spark."""

__version__ = "0.1.0"

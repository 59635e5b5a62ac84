"""Event selection, reconstruction and histogramming for two-arm proton detectors on Spark."""

__version__ = "0.1.0"

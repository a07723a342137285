"""Loan data cleaning and default-risk modelling on Spark."""

__version__ = "0.2.0"

"""Matinee: a box-office data lake and its reports, built on Spark DataFrames."""

__version__ = "0.1.0"

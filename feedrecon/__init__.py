"""Reconcile death-audit deliveries against a person master table using Spark."""

__version__ = "0.2.0"

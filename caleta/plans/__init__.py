"""Runnable queries and jobs over a data folder; each query takes ``(spark, folder)``."""

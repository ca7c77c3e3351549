"""Mortgage lending analytics on Spark.

The package turns loan-level files and county delinquency releases into a dimensional warehouse and
measures how loan terms and delinquency differ between underserved and other census tracts.
Runnable jobs are in :mod:`tractlens.plans`; the other packages take and return DataFrames.
"""

__version__ = "0.1.0"

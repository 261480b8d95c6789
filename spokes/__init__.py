"""spokes: a PySpark warehouse and report library for bike-share trips and payments.

Raw text exports are landed unchanged, typed into a star schema with a
generated calendar, and reported on with native Spark expressions only.
See :mod:`spokes.jobs` for the runnable jobs.
"""

__version__ = "0.1.0"

"""PySpark jobs for a parcel carrier's data warehouse.

``plans`` and ``streaming`` contain the jobs. They are built from ``functions`` (column expressions), ``operators``
(DataFrame transformations), ``sources`` and ``sinks``.
"""

__version__ = "0.1.0"

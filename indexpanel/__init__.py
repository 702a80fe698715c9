"""Spark jobs for panels of economic index series.

``functions``  column expressions for quarter labels, numbers, labels and CSV text
``operators``  DataFrame transformations that work with any series key
``sources``    readers for landed files and feeds, and tables with atomic overwrite
``plans``      batch jobs, each called as ``job(spark, data_dir)``
``streaming``  jobs that incrementally update stored tables as input arrives
"""

__version__ = "0.1.0"

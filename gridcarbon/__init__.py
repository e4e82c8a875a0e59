"""Hourly grid carbon intensity and facility emissions on Spark.

Subpackages:

* ``functions``  column expressions (normalisation, keys, guarded aggregates)
* ``sources``    schemas, table readers, CSV I/O and versioned table storage
* ``operators``  reusable DataFrame operators (revisions, history, windows, checks)
* ``plans``      the energy computations composed from the operators
* ``streaming``  Structured Streaming versions of the maintained tables
* ``jobs``       runnable jobs taking a session and a data folder
"""

__version__ = "0.1.0"

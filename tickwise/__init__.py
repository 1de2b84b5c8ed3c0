"""tickwise: turn market tick feeds into EMA-crossover trend signals on Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks plus whole
jobs that wire them together, for finished tables and for live streams:

* ``functions``  column expressions: decoding tick text, windows, number text.
* ``sources``    readers and writers: the stored tables, the tick topic, the
                 vendor quote files, and versioned result tables.
* ``operators``  the data work: cleaning messages, closing bars, moving
                 averages, crossover signals, lateness and data-quality reports.
* ``plans``      complete batch jobs over a folder of tables.
* ``streaming``  the same work as Structured Streaming queries.
"""

__version__ = "0.1.0"

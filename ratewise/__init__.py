"""ratewise: usage metering, billing and feed auditing as Spark DataFrame jobs.

Operators are functions from DataFrames to DataFrames (``ratewise.operators``);
readers and writers sit at the edges (``ratewise.sources``, ``ratewise.sinks``);
``ratewise.plans`` wires them into the month-end, audit and alerting jobs, and
``ratewise.streaming`` holds the incremental forms of collection, routing and
hourly coverage.
"""

__version__ = "0.1.0"

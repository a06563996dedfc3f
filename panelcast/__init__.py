"""panelcast: monthly panel forecasting as DataFrame operators on Apache Spark.

The package is organised by kind of work:

- ``functions``: Column-level scalar functions (code extraction, period parsing,
  error arithmetic, display formatting).
- ``operators``: DataFrame-in, DataFrame-out transformations (conforming,
  quality rules, panel building, features, metrics, signals, models,
  explanation, forecasting, message screening and answer scoring).
- ``sources``: readers and writers (landing CSV and ZIP files, snapshot,
  reload, keyed merge, append logs, JSON documents).
- ``streaming``: the incremental landing-file flow on Structured Streaming.
- ``plans``: the jobs that read a folder of tables and compose operators
  into the results a data team runs each month.
"""

__version__ = "0.1.0"

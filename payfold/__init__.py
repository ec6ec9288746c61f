"""payfold: monthly workforce pay analytics on Spark.

The library turns monthly pay feeds for four populations (salaried staff, host-country
assignees, overseas staff and fee-paid retainers), a roster and optional promotion,
increment and grade-level inputs into one pay summary per period, and offers the reports a
compensation team runs on it. Every step is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (ID parsing, pay formulas, labels, dates, formatting)
* ``sources``    table readers, upload resolution, the rate file, workbooks and storage
* ``operators``  DataFrame operators (dedup rules, joins, reports, quality checks, history)
* ``plans``      end-to-end jobs that read the tables under a root folder
* ``streaming``  Structured Streaming jobs that apply uploads as they arrive
"""

__version__ = "0.1.0"

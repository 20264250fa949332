"""mfgflow: order, purchasing and stock accounting for a food manufacturer, on Spark.

The package turns the tables of a manufacturer's order database (reference data, stored
orders and purchases, a feed of status changes and a log of API calls) into the jobs that
database used to run one row at a time: intake of calls, bill-of-materials explosion,
order and purchase lifecycles, stock accounting, integrity checks and reports.

Layout:

- ``sources``: declared table schemas, readers, writers and the shared work folder.
- ``functions``: column-level helpers (JSON payloads, status codes, zero-padded ids).
- ``operators``: DataFrame-to-DataFrame building blocks (joins, lifecycle folds, stock).
- ``plans``: jobs that read a folder of tables and return a result DataFrame.
- ``streaming``: Structured Streaming versions of intake, lifecycle and stock jobs.
"""

__version__ = "0.1.0"

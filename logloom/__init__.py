"""logloom: access-log statistics, product tagging, event patterns and stream
basics as Spark DataFrame jobs.

Subpackages:

* ``sources``   - readers for tables, topics, databases, warehouse partitions and file trees
* ``functions`` - reusable column expressions (defaults, bands, rounding, parsing)
* ``operators`` - batch ``DataFrame -> DataFrame`` building blocks
* ``streaming`` - Structured Streaming forms of the statistics, tagging and pattern jobs
* ``sinks``     - writers for topics, databases, search indexes and partitioned files
* ``plans``     - ready-to-run jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"


def _ship_python_functions_by_value() -> None:
    """Python functions that run in Spark tasks (pandas UDFs, stateful
    stream functions, listings) are serialized with their code, so executors
    need not have this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_python_functions_by_value()

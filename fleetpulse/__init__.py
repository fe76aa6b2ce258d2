"""fleetpulse: engine-fault detection on fleet vehicle telemetry with Spark.

Everything is a DataFrame -> DataFrame operator or a job built from them:

* ``functions``  column expressions (time parsing, signal cleaning, clamps,
  engine rules, text and byte decoding)
* ``sources``    table loading, trip-log CSV readers, detector bundles, sinks
* ``operators``  decoding, cleaning, time-series features, rules, isolation
  forests, the fault classifier
* ``plans``      the jobs, one function per job, taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the live scorers
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's code inside Python UDF closures, so executors run
    its pandas UDFs without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()

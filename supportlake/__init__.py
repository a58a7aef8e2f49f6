"""supportlake: customer-support analytics as composable PySpark DataFrame jobs.

Layers:

* ``functions`` - Column expressions (parsing dirty sheet cells, timestamps,
  token estimates, text normalisation rules, hashing).
* ``sources`` - readers and writers: raw sheets and tracker landings, the
  bronze/silver/gold lake layout, partition overwrite, versioned upserts.
* ``operators`` - DataFrame-to-DataFrame operators per domain (sheets, marts,
  tracker conformance, issue analytics, documents, vectors, search,
  conversations).
* ``plans`` - whole jobs that read the input tables from a folder and return
  one DataFrame each, plus the nightly run.
* ``streaming`` - Structured Streaming jobs (tracker landings, live answer
  assembly).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_code_by_value() -> None:
    """Pickle this package's functions by value inside Python UDFs.

    Executors then need only PySpark, pandas and numpy, not an installed copy
    of this package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()

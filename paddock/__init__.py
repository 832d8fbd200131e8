"""paddock: a PySpark batch and streaming analytics library for motor-racing data.

It loads the raw archive exports (circuits, races, teams, drivers, results, pit stops,
lap times, qualifying) into typed Parquet tables, publishes the denormalised race results
and the season standings, and runs the analytical reports, data-quality checks, ratings,
graph and streaming jobs built on them. Everything is expressed with Spark's DataFrame API
so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

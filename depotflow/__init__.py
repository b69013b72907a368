"""PySpark pipelines that load bus and ferry operating data into keyed tables and report on it."""

__version__ = "0.1.0"

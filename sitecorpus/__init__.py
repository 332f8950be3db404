"""Turn a log of fetched web pages into a Markdown corpus and search it, on Apache Spark."""

__version__ = "0.1.0"

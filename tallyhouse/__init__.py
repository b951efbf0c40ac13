"""An incremental analytics warehouse for an online shop, built on PySpark."""

__version__ = "0.2.0"

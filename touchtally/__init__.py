"""Campaign performance and contact frequency analytics on Apache Spark."""

from touchtally.period import Period

__all__ = ["Period"]

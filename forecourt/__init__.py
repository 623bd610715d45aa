"""Forecourt: used-car market analytics and pricing on Apache Spark."""

from forecourt.runtime import build_session

__all__ = ["build_session"]

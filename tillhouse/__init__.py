"""A retail sales warehouse on Spark that builds a star schema and dashboards from POS exports."""

from tillhouse.session import build_session

__all__ = ["build_session"]

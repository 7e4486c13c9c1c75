"""Estimate total drug market sales from the purchases of a panel of outlets, using Spark."""

from panelcast.session import build_session
from panelcast.settings import Settings

__all__ = ["Settings", "build_session"]

"""Clean wind-speed and power-output histories for a fleet of wind generators, on Spark."""

from .config import RunConfig

__all__ = ["RunConfig"]

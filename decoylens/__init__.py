"""Spark jobs that archive, aggregate and analyze SSH honeypot logs."""

from decoylens.errors import DecoylensError
from decoylens.session import build_session

__all__ = ["DecoylensError", "build_session"]

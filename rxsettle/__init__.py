"""Pharmacy claim settlement on Spark: intake, notices, payments, results and their audits."""

from rxsettle.run import Run
from rxsettle.session import build_session
from rxsettle.sources.tables import Tables
from rxsettle.workspace import Workspace

__all__ = ["Run", "Tables", "Workspace", "build_session"]

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rxsettle.llm import frames


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def without_broadcasts(monkeypatch, configured):
    """Disable broadcast joins to exercise the join strategy used for large tables."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})

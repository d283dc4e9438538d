"""Fault injection at ``Storage.rename``, the single commit point for all output."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from rxsettle.storage import Storage

FAULT_MESSAGE = "injected fault"


def inject_write_faults(monkeypatch, output_dir: Path) -> Counter:
    """Make each write under ``output_dir`` fail once, just before or just after it commits."""
    original_rename = Storage.rename
    attempts = Counter()

    def rename_with_fault(storage: Storage, source: str, target: str) -> None:
        if not target.startswith(str(output_dir)):
            return original_rename(storage, source, target)
        relative_path = target.removeprefix(str(output_dir))
        attempts[relative_path] += 1
        if attempts[relative_path] > 1 or zlib.crc32(relative_path.encode()) % 2:
            original_rename(storage, source, target)
        if attempts[relative_path] == 1:
            raise OSError(FAULT_MESSAGE)

    monkeypatch.setattr(Storage, "rename", rename_with_fault)
    return attempts


def retry_on_injected_fault(operation: Callable):
    while True:
        try:
            return operation()
        except Exception as error:
            if FAULT_MESSAGE not in str(error):
                raise

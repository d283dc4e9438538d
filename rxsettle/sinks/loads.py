"""Directory layout and commit protocol for table loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from posixpath import basename
from typing import NamedTuple

from rxsettle.storage import Storage

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

_MERGED = "merged"
_CARRYOVER_FILE = "_carried.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs write to a table concurrently. The later write is not committed."""


class Load(NamedTuple):
    """A load directory named ``<number>-<kind>-<label>``, with ``path`` relative to the table."""

    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> Load:
        number, kind, label = basename(path).split("-", 2)
        return cls(int(number), kind, label, path)


class LoadFolder:
    """Manages a table's loads, committing each with a single atomic rename.

    Compaction starts a new generation in a subdirectory. Only the latest generation is listed, so
    write cost does not grow with table history. Older loads are left in place for active readers.
    """

    def __init__(self, storage: Storage, path: str) -> None:
        self.storage = storage
        self.path = path

    def live(self) -> list[Load]:
        """Return the loads that make up the current table, in commit order."""
        generation = self._generation()
        manifest_path = f"{self.path}/{generation}{_CARRYOVER_FILE}"
        retained_paths = (
            self.storage.read_json(manifest_path)["loads"] if generation else []
        )
        loads = [*map(Load.at, retained_paths), *self._listed(generation)]
        return loads[
            max(
                (i for i, load in enumerate(loads) if load.kind == REPLACE), default=0
            ) :
        ]

    def recent_count(self) -> int:
        return len(self._listed(self._generation()))

    def find(self, label: str) -> Load | None:
        """Find the load written under ``label``, even if it has since been compacted."""
        generation = self._generation()
        for load in reversed(self._listed(generation)):
            if load.label == label:
                return load
        if generation and self.storage.exists(self._signpost(label)):
            return Load.at(self.storage.read_json(self._signpost(label))["path"])
        return None

    def add(self, kind: str, label: str, write: Callable[[str], None]) -> None:
        generation = self._generation()
        recent_loads = self._listed(generation)
        number = recent_loads[-1].number + 1 if recent_loads else 1
        self._publish(f"{generation}{number:08d}-{kind}-{label}", write, recent_loads)

    def fold(
        self, retained: Sequence[Load], writers: Mapping[str, Callable[[str], None]]
    ) -> None:
        """Start a generation with ``retained`` loads plus one compacted load per writer."""
        recent_loads = self._listed(self._generation())
        if not recent_loads:
            return
        for load in recent_loads:
            self.storage.publish_json({"path": load.path}, self._signpost(load.label))

        def write_generation(staging_path: str) -> None:
            for number, (kind, write) in enumerate(
                writers.items(), recent_loads[-1].number + 1
            ):
                write(f"{staging_path}/{number:08d}-{kind}-{_MERGED}")
            manifest = {"loads": [load.path for load in retained]}
            self.storage.write_json(manifest, f"{staging_path}/{_CARRYOVER_FILE}")

        self._publish(
            f"generation-{self._generation_count() + 1}", write_generation, recent_loads
        )

    def _publish(
        self, name: str, write: Callable[[str], None], expected_loads: list[Load]
    ) -> None:
        def write_and_check_conflicts(staging_path: str) -> None:
            write(staging_path)
            if self._listed(self._generation()) != expected_loads:
                raise ConcurrentWriteError(
                    f"{self.path} changed while {name} was being written"
                )

        self.storage.publish(f"{self.path}/{name}", write_and_check_conflicts)

    def _generation_count(self) -> int:
        return self.storage.count_numbered(f"{self.path}/generation-")

    def _generation(self) -> str:
        """Return the latest generation's prefix with a trailing slash, or "" for the initial one."""
        count = self._generation_count()
        return f"generation-{count}/" if count else ""

    def _listed(self, generation: str) -> list[Load]:
        names = self.storage.names(f"{self.path}/{generation}".rstrip("/"))
        return [Load.at(generation + name) for name in names]

    def _signpost(self, label: str) -> str:
        return f"{self.path}/_labels/{label}.json"

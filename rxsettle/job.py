"""The shape of every job that has more than one output: decide once, then deliver repeatably."""

from __future__ import annotations

import inspect
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import cached_property, wraps
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import scratch_scope
from rxsettle.sources.tables import Tables
from rxsettle.storage import Storage
from rxsettle.workspace import Workspace

log = logging.getLogger(__name__)

Summary = dict[str, int]

_SETTINGS = "_settings.json"


def repeatable(entry_point: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make every call that names an ``output`` but no ``run`` a run of its own.

    All such calls share the default run's time. A call after one that failed resumes it; a call
    after one that finished gets a new label, so it sees what has changed since.
    """

    @wraps(entry_point)
    def call(*args, **kwargs) -> DataFrame:
        given = inspect.signature(entry_point).bind(*args, **kwargs).arguments
        if "run" in given or not given.get("output"):
            return entry_point(*args, **kwargs)
        calls = f"{given['output']}/runs/{entry_point.__name__}/call-"
        storage = Storage(given["spark"], calls)
        number = storage.count_numbered(calls) + 1
        repeat = f"_{entry_point.__name__}_{number}" if number > 1 else ""
        result = entry_point(*args, **kwargs, run=replace(DEFAULT_RUN, repeat=repeat))
        try:
            storage.publish_json({}, f"{calls}{number}")
        except Exception:
            # If the mark is there all the same, an error would make the caller start another run.
            if not storage.exists(f"{calls}{number}"):
                raise
        return result

    return call


@dataclass
class Job(ABC):
    """A run stores what it selected, its plan, before it changes anything.

    Every output derives from the stored plan and is written under the run's label, so a restart
    repeats no write and revisits no decision, although the tables may have moved on. A run that
    stopped half-way is finished by the next run of the same job, whatever that one's time.

    ``tables`` are what the job selects from: the workspace unless given. The plan is stored in a
    folder per value of ``plan_partitions``, so that an output reads only its own rows.
    """

    name: ClassVar[str]
    plan_partitions: ClassVar[Sequence[str]] = ()

    workspace: Workspace
    run: Run = DEFAULT_RUN
    tables: Tables | None = None
    label: str = ""

    def __post_init__(self) -> None:
        self.spark = self.workspace.spark
        self.storage = self.workspace.storage
        self.tables = self.tables or self.workspace
        self.label = self.label or f"{self.name}-{self.run.id}"
        if self.is_planned():
            stored = self.storage.read_json(self.progress("plan", _SETTINGS))
            started, *naming = stored["run"]
            self.run = Run(datetime.fromisoformat(started), *naming)
            vars(self).update(stored["options"])

    @abstractmethod
    def select(self) -> DataFrame:
        """Decide what this run will do. Changes no table and publishes no file."""

    @abstractmethod
    def deliver(self) -> Summary:
        """Write the outputs of ``plan`` and count them. May be called again after a failure."""

    @cached_property
    def plan(self) -> DataFrame:
        """The stored plan; the first use makes it."""
        if not self.is_planned():
            with scratch_scope():
                self._store_plan(self.select())
        schema = self.storage.read_json(self.progress("plan", _SETTINGS))["schema"]
        schema = StructType.fromJson(schema)
        return self.storage.read_parquet(schema, self.progress("plan")).select(
            schema.names
        )

    def is_planned(self) -> bool:
        return self.storage.exists(self.progress("plan"))

    def execute(self) -> Summary:
        """Finish what earlier runs left open, then do this run unless it is done already."""
        self.finish_earlier_runs()
        return self._finish()

    def finish_earlier_runs(self) -> None:
        for label in self.storage.names(self.workspace.path("runs", self.name, "open")):
            if label != self.label:
                earlier = replace(self, label=label)
                if earlier.is_planned():
                    earlier._finish()

    def progress(self, *parts: str) -> str:
        """A path in this run's own folder."""
        return self.workspace.path("runs", self.name, "started", self.label, *parts)

    def quarantine(self, reason: str, rows: DataFrame) -> None:
        """Set ``rows`` aside under ``quarantine/<job>/<reason>/<run>``."""
        path = self.workspace.path("quarantine", self.name, reason, self.label)
        self.storage.publish_parquet(rows, path)

    @property
    def _open_mark(self) -> str:
        """Exists from before the plan until after the receipt, so finished runs go unlisted."""
        return self.workspace.path("runs", self.name, "open", self.label)

    def _store_plan(self, selected: DataFrame) -> None:
        """Its time and plain options go with it, and also hold for whoever finishes the run."""
        given = {field.name: getattr(self, field.name) for field in fields(self)}
        settings = {
            "run": [self.run.time.isoformat(), self.run.environment, self.run.repeat],
            "options": {
                k: v for k, v in given.items() if isinstance(v, (str, bool, dict))
            },
            "schema": selected.schema.jsonValue(),
        }

        def write(draft: str) -> None:
            selected.write.partitionBy(*self.plan_partitions).parquet(draft)
            self.storage.write_json(settings, f"{draft}/{_SETTINGS}")
            self.storage.publish_json({}, self._open_mark)

        self.storage.publish(self.progress("plan"), write)

    def _finish(self) -> Summary:
        receipt = self.workspace.path(
            "runs", self.name, "finished", f"{self.label}.json"
        )
        if self.storage.exists(receipt):
            log.info(
                "%s has finished before; give a new run time to run again", self.label
            )
        else:
            with scratch_scope():
                self.storage.publish_json(self.deliver(), receipt)
        if self.storage.exists(self._open_mark):
            self.storage.rename(self._open_mark, self.progress("_closed"))
        summary = self.storage.read_json(receipt)
        log.info("%s: %s", self.label, summary)
        return summary

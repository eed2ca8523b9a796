"""Base class and runner for studies. Steps run in a fixed order and share results through an output directory."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame

from statloom.operators.profile import count_where
from statloom.sources.fingerprint import compute_input_fingerprint
from statloom.sources.store import ResultStore

logger = logging.getLogger(__name__)


class MissingStepError(RuntimeError):
    """Raised when a selected step depends on an upstream step whose output is missing or stale."""


@dataclass(frozen=True)
class Study(ABC):
    """Base class for studies. Dataclass fields hold the configuration, and each step is a method.

    ``prepare`` reads the input. All other steps read only the saved output of upstream steps.
    """

    # Maps each step to its upstream dependencies, in execution order.
    STEPS: ClassVar[dict[str, tuple[str, ...]]]

    @abstractmethod
    def prepare(self, df: DataFrame, store: ResultStore) -> None:
        """Write the table used by downstream steps."""

    def run(
        self,
        df: DataFrame,
        store: ResultStore,
        steps: Collection[str] | None = None,
        rerun: bool = False,
    ) -> list[str]:
        """Run the selected steps (all by default) in ``STEPS`` order and return the names of those executed.

        A completed step is skipped unless ``rerun`` is set or the configuration, the input's plan or files, or
        an upstream step's output has changed. Inputs that ``compute_input_fingerprint`` cannot fingerprint, such
        as in-memory tables, are always treated as changed.
        """
        return StudyRun(self, df, store, steps).execute(rerun)


class StudyRun:
    """Runs selected study steps on one input. The constructor raises ``MissingStepError`` for unmet dependencies."""

    def __init__(
        self,
        study: Study,
        df: DataFrame,
        store: ResultStore,
        steps: Collection[str] | None = None,
    ) -> None:
        selected_steps = set(study.STEPS if steps is None else steps)
        if unknown_steps := selected_steps - study.STEPS.keys():
            raise ValueError(
                f"Unknown steps {sorted(unknown_steps)}; the steps are {list(study.STEPS)}."
            )
        self.store = store
        self._study, self._df = study, df
        self._steps = [step for step in study.STEPS if step in selected_steps]
        self._origin = {
            "settings": repr(study),
            "input": compute_input_fingerprint(df) or uuid.uuid4().hex,
        }
        for step in self._steps:
            for upstream in study.STEPS[step]:
                if upstream not in selected_steps and not self._finished(upstream):
                    raise MissingStepError(
                        f"Step '{step}' needs step '{upstream}', which has no up-to-date output in {store.root}."
                    )

    def execute(self, rerun: bool = False) -> list[str]:
        """See ``Study.run``."""
        executed = []
        for step in self._steps:
            if rerun or not self._finished(step):
                logger.info("Running step %s into %s", step, self.store.root)
                self._execute(step)
                executed.append(step)
            else:
                logger.info("Reusing step %s in %s", step, self.store.root)
        return executed

    def study_finished(self) -> bool:
        """Return whether all steps of the study, selected or not, have up-to-date output."""
        return all(map(self._finished, self._study.STEPS))

    def _execute(self, step: str) -> None:
        if self._record(step):
            # Clear the completion marker first, since a failed run could leave a mix of old and new tables.
            self.store.write_json(f"step_{step}", {})
        if step == "prepare":
            self._study.prepare(self._df, self.store)
        else:
            getattr(self._study, step)(self.store)
        self.store.write_json(
            f"step_{step}", {"run": uuid.uuid4().hex, "basis": self._basis(step)}
        )

    def _finished(self, step: str) -> bool:
        up_to_date = self._record(step).get("basis") == self._basis(step)
        return up_to_date and all(map(self._finished, self._study.STEPS[step]))

    def _basis(self, step: str) -> dict:
        """Return a step's lineage: upstream run IDs, or the configuration and input fingerprint for a root step."""
        return {
            upstream: self._record(upstream).get("run")
            for upstream in self._study.STEPS[step]
        } or self._origin

    def _record(self, step: str) -> dict:
        return (
            self.store.read_json(f"step_{step}")
            if self.store.current(f"step_{step}")
            else {}
        )


def save_row_counts(
    store: ResultStore,
    df: DataFrame,
    model_filter: Column,
    rows_read: int | None = None,
) -> None:
    """Write the input row count (by default that of ``df``) and the number of rows matching ``model_filter``."""
    counts = count_where(df, modelled=model_filter).first()
    rows_read = counts.row_count if rows_read is None else rows_read
    store.write_json(
        "row_counts", {"rows_read": rows_read, "rows_modelled": counts.modelled}
    )

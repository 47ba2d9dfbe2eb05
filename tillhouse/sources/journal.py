"""Journal of started and finished job runs that modify a warehouse, stored as empty marker files."""

from __future__ import annotations

from typing import NamedTuple

from tillhouse.sources.folders import Folder


class JournalEntry(NamedTuple):
    """One job run. ``raw_version`` is the last raw table version loaded, or None until it finishes."""

    number: int
    job: str
    raw_version: int | None


class Journal:
    """Tracks multi-table jobs with one marker before the first write and another after the last."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def entries(self) -> list[JournalEntry]:
        """Return all runs, oldest first."""
        runs = {}
        for run_number, job, *version in (
            name.split("-") for name in self._folder.names()
        ):
            runs[run_number] = JournalEntry(
                int(run_number), job, int(*version) if version else None
            )
        return list(runs.values())

    def unfinished(self) -> JournalEntry | None:
        """Return the latest run if it is unfinished, otherwise None."""
        return next(
            (entry for entry in self.entries()[-1:] if entry.raw_version is None), None
        )

    def loaded_raw_version(self) -> int:
        """Return the raw table version last loaded into the analytics tables, or 0 if none."""
        versions = [
            entry.raw_version
            for entry in self.entries()
            if entry.raw_version is not None
        ]
        return versions[-1] if versions else 0

    def latest(self, job: str) -> int:
        """Return the job's latest run number, or 0 if it has never run."""
        return max(
            (entry.number for entry in self.entries() if entry.job == job), default=0
        )

    def begin(self, job: str) -> JournalEntry:
        """Record a new run, or resume the unfinished one if it belongs to the same job."""
        unfinished_entry = self.unfinished()
        if unfinished_entry and unfinished_entry.job == job:
            return unfinished_entry
        entry = JournalEntry(len(self.entries()) + 1, job, None)
        self._folder.touch(f"{entry.number:09d}-{job}")
        return entry

    def finish(self, entry: JournalEntry, raw_version: int | None = None) -> None:
        """Mark a run as finished. ``raw_version`` defaults to the last loaded version."""
        version = self.loaded_raw_version() if raw_version is None else raw_version
        self._folder.touch(f"{entry.number:09d}-{entry.job}-{version}")

"""Track and clean up folders created by this process, the only ones that the library ever deletes.

Each folder gets a unique random name and is tracked in memory. No argument, setting or stored record can therefore
redirect a delete to another path, and data written by other processes is never deleted.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from tidemark.paths import SharedPath

_lock = threading.Lock()
_innermost_job: ContextVar[JobScope | None] = ContextVar("job", default=None)
_running_jobs: set[JobScope] = set()
_ended_writes: defaultdict[str, list[ManagedFolder]] = defaultdict(list)


class ManagedFolder:
    """A folder that contains only data written by this process."""

    def __init__(self, path: SharedPath):
        self.path = path

    @staticmethod
    def below(parent: SharedPath, prefix: str) -> ManagedFolder:
        """Return a uniquely named folder under ``parent``, without creating it."""
        return ManagedFolder(parent / f"{prefix}{uuid.uuid4().hex[:16]}")

    def remove(self, retained_paths: Collection[str] = ()) -> list[str]:
        """Delete the folder, or only its entries that are not in ``retained_paths``. Return the deleted paths."""
        if str(self.path) in retained_paths:
            return []
        entries = (
            [self.path / name for name in self.path.names()] if retained_paths else []
        )
        unreferenced = [entry for entry in entries if str(entry) not in retained_paths]
        to_delete = unreferenced if len(unreferenced) < len(entries) else [self.path]
        return [
            str(path)
            for path in to_delete
            if path.system.delete(path.hadoop_path, True)
        ]


class JobScope:
    """Context manager that deletes a job's scratch data on exit, so its DataFrames must not be used afterwards.

    While it is active, the stored folders that it has read are protected from vacuuming, even if they are replaced.
    """

    def __init__(self) -> None:
        self._scratch: list[ManagedFolder] = []
        self._read: set[str] = set()

    def __enter__(self) -> JobScope:
        self._outer, self._token = _innermost_job.get(), _innermost_job.set(self)
        with _lock:
            _running_jobs.add(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _innermost_job.reset(self._token)
        with _lock:
            _running_jobs.remove(self)
        for folder in self._scratch:
            folder.remove()

    @staticmethod
    def current() -> JobScope | None:
        """Return the caller's innermost active job scope, if any."""
        return _innermost_job.get()

    def own(self, folder: ManagedFolder) -> None:
        """Register ``folder`` for deletion when this scope exits."""
        self._scratch.append(folder)

    def hand_on(self, folder: ManagedFolder) -> None:
        """Release ``folder`` from this scope and transfer ownership to the enclosing scope, if there is one."""
        self._scratch.remove(folder)
        if self._outer:
            self._outer.own(folder)


def register_read(folders: Iterable[str]) -> None:
    """Protect stored folders from vacuuming until the current job scope exits."""
    if job := JobScope.current():
        with _lock:
            job._read.update(folders)


@contextmanager
def writing_below(table: SharedPath, prefix: str) -> Iterator[SharedPath]:
    """Yield a new folder path under ``table``.

    The write must commit or abort within the block; the folder only becomes eligible for vacuuming afterwards.
    """
    folder = ManagedFolder.below(table, prefix)
    try:
        yield folder.path
    finally:
        if folder.path.exists():
            with _lock:
                _ended_writes[str(table)].append(folder)


class VacuumSnapshot:
    """Snapshot of a table's finished writes. Any that are not current can never become current later."""

    def __init__(self, table: SharedPath):
        self._table = str(table)
        with _lock:
            self._folders = list(_ended_writes.get(self._table, ()))

    def remove_all_but(self, current_paths: Collection[str] = ()) -> list[str]:
        """Delete the snapshot's data that is neither in ``current_paths`` nor read by a running job.

        ``current_paths`` must be read after the snapshot was taken.
        """
        with _lock:
            retained_paths = set(current_paths).union(
                *(job._read for job in _running_jobs)
            )
        deleted = [
            path for folder in self._folders for path in folder.remove(retained_paths)
        ]
        if deleted_set := set(deleted):
            with _lock:
                _ended_writes[self._table] = [
                    folder
                    for folder in _ended_writes[self._table]
                    if str(folder.path) not in deleted_set
                ]
        return deleted

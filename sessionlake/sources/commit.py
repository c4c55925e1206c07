"""Atomic changes to a table kept as folders.

A write puts its folders under ``<root>/run=<id>/`` and then publishes a new
list of live folders, ``<root>/_live/<number>.json``, with one rename.
Readers use only the folders that the newest list names, so they see all of
a write or nothing of it, and a write that stops half way changes nothing.

A folder name can be live in several runs at once: a write either replaces
what was there or adds to it.  Folders that no list names any more, and old
lists, stay until the table's retention policy removes them; a reader that
started from an older list still finds its files.

Several writers can work at once.  A list's number is taken by the first that
publishes it, and a writer that read an older list of folders which another one
has changed since gets a :class:`ConflictError`: it has to start again from the
new ones.  This needs a file system whose rename refuses an existing target, as
HDFS does; on a local disk only writers of one process are kept apart.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid

from pyspark.sql import SparkSession

from sessionlake.runtime import Files

log = logging.getLogger("sessionlake")

_publishing = threading.Lock()


class ConflictError(RuntimeError):
    """Another writer has changed the same folders since they were read."""


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def run_dir(root: str, run: str) -> str:
    return f"{root.rstrip('/')}/run={run}"


def _newest_list(files: Files, root: str) -> int:
    """Number of the newest list of live folders; 0 before the first write."""
    names = files.list_files(f"{root.rstrip('/')}/_live")
    return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)


def _list_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/_live/{number:012d}.json"


def version(spark: SparkSession, root: str) -> int:
    """Number of the newest list of live folders; 0 before the first write."""
    return _newest_list(Files(spark, root), root)


def has_version(spark: SparkSession, root: str, number: int) -> bool:
    """Whether the list of live folders of version ``number`` is still there."""
    return Files(spark, root).exists(_list_path(root, number))


def _runs(files: Files, root: str, number: int) -> dict[str, list[str]]:
    return json.loads(files.read_text(_list_path(root, number))) if number else {}


def live_folders(spark: SparkSession, root: str, number: int | None = None) -> dict[str, list[str]]:
    """Full paths of the live folders of the table at ``root``, by folder name, now or in version ``number``."""
    files = Files(spark, root)
    live = _runs(files, root, _newest_list(files, root) if number is None else number)
    return {name: [f"{run_dir(root, run)}/{name}" for run in runs] for name, runs in live.items()}


def publish(spark: SparkSession, root: str, run: str, replaced: list[str], added: list[str] = (),
            drop_others: bool = False, seen: int | None = None) -> None:
    """Make the folders that ``run`` wrote live: in place of, or beside, those of the same name.

    ``drop_others`` ends the life of all other folders.  ``seen`` is the version
    that the run was computed from; if the folders it touches have changed since,
    nothing is published and :class:`ConflictError` is raised.
    """
    if not replaced and not added:
        return
    files = Files(spark, root)
    draft = f"{root.rstrip('/')}/_live/{run}.draft"
    with _publishing:
        while True:
            newest = _newest_list(files, root)
            live = _runs(files, root, newest)
            if seen is not None and seen != newest:
                before = _runs(files, root, seen)
                touched = live.keys() | before.keys() if drop_others else [*replaced, *added]
                if any(live.get(name) != before.get(name) for name in touched):
                    raise ConflictError(f"{root}: other writers changed it after version {seen}")
            if drop_others:
                live = {}
            live |= {name: [run] for name in replaced}
            live |= {name: [*live.get(name, []), run] for name in added}
            files.write_text(draft, json.dumps(live, sort_keys=True))
            if files.rename_new(draft, _list_path(root, newest + 1)):
                break
            if _newest_list(files, root) == newest:
                raise OSError(f"could not publish {draft}")
    log.info("%s: replaced %d folder(s), added to %d", root, len(replaced), len(added))

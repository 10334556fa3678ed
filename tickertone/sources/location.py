"""Output locations with atomic commits.

Every write goes to a new directory under ``data/``. Once it completes, a versioned JSON commit record
under ``_commits/`` lists the active directories. Readers use the latest commit, so a job that fails
mid-write leaves the previous version intact. A location supports one writer at a time. Versions are
contiguous from 1 and all commit records must be retained, since the latest is found by binary search.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

# Directories created by this process. Only these are ever deleted.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A directory on any Hadoop-compatible file system."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the full path of ``name`` under the root."""
        return f"{self.root.rstrip('/')}/{name}"

    def exists(self) -> bool:
        """Return whether any path matches the root, which may be a glob pattern."""
        return bool(self._files().globStatus(self._hadoop_path(self.root)))

    def new_folder(self) -> str:
        """Return a unique data directory name for a single write.

        Raises if the root contains unrelated files, since the first commit would hide them from readers.
        """
        if set(self.visible_names()) - {"data"}:
            raise ValueError(
                f"{self.root} already holds other files; choose a new or empty folder"
            )
        return self.own_folder("data")

    def own_folder(self, parent: str) -> str:
        """Return a unique directory name under ``parent`` and register it as deletable by this process."""
        name = f"{parent}/{uuid.uuid4().hex}"
        _own_folders.add(self.path(name))
        return name

    def visible_names(self, folder: str = "") -> list[str]:
        """List the entries in ``folder``, excluding the hidden ones that Spark's readers ignore."""
        fs = self._files()
        path = self._hadoop_path(self.path(folder))
        names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file within the location, failing if the target already exists."""
        fs = self._files()
        target = self._hadoop_path(self.path(new_name))
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(
            self._hadoop_path(self.path(name)), target
        ):
            raise RuntimeError(f"Another job wrote to {self.root} in the meantime")

    def discard_if_own(self, name: str) -> None:
        """Delete a superseded directory if this process created it. Older ones are left to retention policies."""
        folder = self.path(name)
        if folder in _own_folders:
            self._files().delete(self._hadoop_path(folder), True)
            _own_folders.discard(folder)

    def current(self) -> dict | None:
        """Return the latest commit record, or ``None`` if there are no commits."""
        version = self._latest_version()
        if not version:
            return None
        stream = self._files().open(
            self._hadoop_path(self.path(_commit_file_path(version)))
        )
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def commit(self, record: dict, after: dict | None) -> None:
        """Commit ``record`` as the next version. ``after`` is its base commit, which must still be the latest."""
        version = after["version"] + 1 if after else 1
        temp_file = f"_commits/draft-{uuid.uuid4().hex}"
        stream = self._files().create(self._hadoop_path(self.path(temp_file)), False)
        try:
            stream.write(json.dumps(record | {"version": version}).encode())
        finally:
            stream.close()
        self.move(temp_file, _commit_file_path(version))

    def _latest_version(self) -> int:
        fs = self._files()

        def is_missing(version: int) -> bool:
            return not fs.exists(
                self._hadoop_path(self.path(_commit_file_path(version)))
            )

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _files(self):
        return self._hadoop_path(self.root).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"

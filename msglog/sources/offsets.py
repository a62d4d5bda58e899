"""The offset index of an archive: which file holds which offsets of a queue.

Whoever writes to an archive adds a row per new file below ``_offsets``, a folder that
Spark's own readers pass over.  A reader keeps the rows of its queue sorted by offset and
finds the files of a range by bisection.  It therefore opens only files that it needs,
however many the archive has.
"""

from __future__ import annotations

from typing import Iterator, List, Optional, Tuple

import numpy as np

INDEX_FOLDER = "_offsets"

# Each write has its own folder below a queue's, so that its files are found without a listing of all.
PART = "part"

INDEX_SCHEMA = (
    "stream string, part string, file string, first_offset bigint, last_offset bigint, n_messages bigint, "
    "first_received timestamp, last_received timestamp"
)

# Characters Spark escapes as %XX in a partition folder name (plus control characters).
_PATH_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder(value: str, column: str = "stream") -> str:
    """The folder name Spark gives partition ``<column>=<value>``."""
    return f"{column}=" + "".join(
        f"%{ord(c):02X}" if c in _PATH_ESCAPED or ord(c) < 0x20 else c for c in value
    )


def located(path: str):
    """(file system, path on it) of a local path or of a URI such as ``file:``, ``hdfs:`` or ``s3:``."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def is_folder(path: str) -> bool:
    from pyarrow import fs

    files, place = located(path)
    return files.get_file_info(place).type == fs.FileType.Directory


class OffsetIndex:
    """The files of one queue; pickles without them, so that tasks don't carry the index."""

    def __init__(self, archive: str, queue: str):
        self.__setstate__((archive.rstrip("/"), queue))

    def __getstate__(self) -> Tuple[str, str]:
        return self.archive, self.queue

    def __setstate__(self, state: Tuple[str, str]) -> None:
        self.archive, self.queue = state
        self.seen: set = set()
        self.bounds: dict = {}
        self._sort()

    def _sort(self) -> None:
        rows = sorted((first, last, file, held) for file, (first, last, held) in self.bounds.items())
        self.files: List[str] = [file for _, _, file, _ in rows]
        self.first, self.last, self.held = (np.array([r[i] for r in rows], np.int64) for i in (0, 1, 3))
        # The largest offset up to each file: files of later writes may lie between older ones.
        self.reach = np.maximum.accumulate(self.last)

    def refresh(self) -> None:
        """Take in what was written since the last look."""
        import pyarrow.parquet as pq
        from pyarrow import fs

        files, place = located(f"{self.archive}/{INDEX_FOLDER}/{partition_folder(self.queue)}")
        found = {i.path for i in files.get_file_info(fs.FileSelector(place, allow_not_found=True)) if i.path.endswith(".parquet")}
        for path in sorted(found - self.seen):
            rows = pq.read_table(path, filesystem=files, columns=["part", "file", "first_offset", "last_offset", "n_messages"], partitioning=None)
            for part, file, *bounds in zip(*(c.to_pylist() for c in rows.columns)):
                self.bounds[f"{self.archive}/{partition_folder(self.queue)}/{partition_folder(part, PART)}/{file}"] = bounds
        if found - self.seen:
            self.seen |= found
            self._sort()

    def largest(self, position: int) -> int:
        """The queue's largest offset, else ``position`` if that is above it."""
        return max(position, int(self.reach[-1])) if len(self.reach) else position

    def smallest_above(self, position: int) -> int:
        """A bound that no offset above ``position`` falls below."""
        return next((max(first, position + 1) for first, _ in self.between(position)), position + 1)

    def messages(self, lo: int, hi: int) -> int:
        """How many messages the files hold that can have offsets in ``(lo, hi]``."""
        end = int(np.searchsorted(self.first, hi, "right"))
        return int(self.held[:end][self.last[:end] > lo].sum())

    def between(self, lo: int, hi: Optional[int] = None) -> Iterator[Tuple[int, str]]:
        """(smallest offset, file) of the files that can hold offsets in ``(lo, hi]``, by smallest offset."""
        start = int(np.searchsorted(self.reach, lo, "right"))
        end = len(self.files) if hi is None else int(np.searchsorted(self.first, hi, "right"))
        for i in range(start, end):
            if self.last[i] > lo:
                yield int(self.first[i]), self.files[i]


def indexed(archive: str, queue: str) -> Optional[OffsetIndex]:
    """The index of a queue as it is now; None for an archive without one."""
    if not is_folder(f"{archive.rstrip('/')}/{INDEX_FOLDER}"):
        return None
    index = OffsetIndex(archive, queue)
    index.refresh()
    return index

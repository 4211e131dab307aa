"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous, so they are cleaned up with the task, even if its executor is lost.
"""

import tempfile
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Approximate working memory per tuple when processing a block.
_WORKING_BYTES_PER_ITEM = 256


@dataclass(frozen=True)
class Workspace:
    """A task's spill directory and the spill threshold for each array or queue.

    If ``folder`` is None, everything stays in memory.
    """

    folder: str | None
    memory_bytes: int

    @property
    def block(self) -> int:
        """The number of tuples to process at a time."""
        return max(2, self.memory_bytes // _WORKING_BYTES_PER_ITEM)

    def fits(self, num_bytes: int) -> bool:
        """Return whether ``num_bytes`` can be held in memory without spilling."""
        return self.folder is None or num_bytes <= self.memory_bytes

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the spill threshold."""
        if self.fits(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def spool(self, dtype: type) -> "Spool":
        """Create a builder for an array whose length isn't known in advance."""
        return Spool(self, dtype)

    def joined(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate chunks into one array, memory-mapped if it exceeds the spill threshold."""
        spool = self.spool(dtype)
        for chunk in chunks:
            spool.add(chunk)
        return spool.array()


class Spool:
    """An append-only array builder backed by a spooled temporary file."""

    def __init__(self, workspace: Workspace, dtype: type) -> None:
        self.length = 0
        self._workspace = workspace
        self._dtype = dtype
        self._file = tempfile.SpooledTemporaryFile(
            workspace.memory_bytes if workspace.folder else 0, dir=workspace.folder
        )

    def add(self, chunk: np.ndarray) -> None:
        """Append a chunk of values."""
        self._file.write(chunk.astype(self._dtype).tobytes())
        self.length += len(chunk)

    def array(self) -> np.ndarray:
        """Close the spool and return its array, memory-mapped if it exceeds the spill threshold."""
        with self._file as file:
            if self._workspace.fits(file.tell()):
                file.seek(0)
                return np.frombuffer(file.read(), self._dtype)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class TupleQueue:
    """A disk-backed priority queue of integer tuples, keyed by their first element.

    ``bounds`` range-partitions the priorities into buckets. The consumer drains one bucket at a
    time, in FIFO or LIFO order. Each bucket is a list of extents in the spill file, followed by the
    tuples that are still in memory.
    """

    def __init__(
        self, workspace: Workspace, bounds: np.ndarray, empty_block: np.ndarray
    ) -> None:
        self._workspace = workspace
        self._bounds = bounds
        self._empty = empty_block
        self._tuple_bytes = empty_block.shape[1] * empty_block.itemsize
        self._lanes: list[deque[range | np.ndarray]] = [deque() for _ in bounds[1:]]
        self._held = 0
        self._file = None

    def __enter__(self) -> "TupleQueue":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._file:
            self._file.close()

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must be sorted by ascending priority."""
        offsets = np.searchsorted(tuples[:, 0], self._bounds)
        for bucket in np.flatnonzero(np.diff(offsets)):
            self._lanes[bucket].append(
                tuples[offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._held += len(tuples)
        if not self._workspace.fits(self._held * self._tuple_bytes):
            self._spill()

    def pop(self, bucket: int, *, newest_first: bool = False) -> np.ndarray:
        """Dequeue up to one block of tuples from a bucket."""
        chunks = self._lanes[bucket]
        popped = [self._empty]
        capacity = self._workspace.block
        while chunks and capacity:
            if newest_first:
                chunk, rest = (full_chunk := chunks.pop())[-capacity:], full_chunk[
                    :-capacity
                ]
                chunks.extend([rest] if len(rest) else [])
            else:
                chunk, rest = (full_chunk := chunks.popleft())[:capacity], full_chunk[
                    capacity:
                ]
                chunks.extendleft([rest] if len(rest) else [])
            popped.append(self._load(chunk)[:: -1 if newest_first else 1])
            capacity -= len(chunk)
        return np.concatenate(popped)

    def _load(self, chunk: range | np.ndarray) -> np.ndarray:
        if not isinstance(chunk, range):
            self._held -= len(chunk)
            return chunk
        self._file.seek(chunk.start * self._tuple_bytes)
        data = self._file.read(len(chunk) * self._tuple_bytes)
        return np.frombuffer(data, self._empty.dtype).reshape(len(chunk), -1)

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile(dir=self._workspace.folder)
        end = self._file.seek(0, 2) // self._tuple_bytes
        for chunks in self._lanes:
            buffered = []
            while chunks and not isinstance(chunks[-1], range):
                buffered.append(chunks.pop())
            if buffered:
                self._file.writelines(chunk.tobytes() for chunk in reversed(buffered))
                chunks.append(range(end, end := end + sum(map(len, buffered))))
        self._held = 0

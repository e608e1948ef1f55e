"""Tables that support small upserts without a full rewrite."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltmart.sources.store import Transaction, Snapshot

# Small-folder compaction skips folders with at least this many rows, and runs only above the folder count threshold.
_FULL_FOLDER_ROWS = 10_000_000
_FOLDER_COUNT_THRESHOLD = 16


@dataclass(frozen=True)
class UpsertTable:
    """A stored table with a `combine` function that merges rows sharing a key into one.

    `combine` must be independent of input order and batching, so that updates can simply be appended and merged
    on read. A folder is compacted only when the newer folders together have more rows than it does, so both the
    folder count and the write amplification grow logarithmically with table size.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per key, with all updates applied."""
        rows = snapshot.read(self.name)
        return rows if self.is_compact(snapshot) else self.combine(rows)

    def upsert(self, txn: Transaction, rows: DataFrame) -> None:
        """Upsert `rows` into the table, creating it if it doesn't exist."""
        txn.append(self.name, self.combine(rows))
        if (
            compaction_start := _find_compaction_start(txn.folder_row_counts(self.name))
        ) is not None:
            txn.merge_folders(self.name, compaction_start, self.combine)

    def compact(self, txn: Transaction) -> None:
        """Compact the data files to one row per key, for tools that read the files directly."""
        if not self.is_compact(txn):
            txn.merge_folders(self.name, 0, self.combine)

    def is_compact(self, snapshot: Snapshot) -> bool:
        return len(snapshot.folders(self.name)) == 1


def compact_small_folders(txn: Transaction, table_name: str) -> None:
    """Compact the small folders that accumulate from per-batch appends. The first folder is never rewritten."""
    row_counts = txn.folder_row_counts(table_name)
    first_candidate = 1 + max(
        (index for index, count in enumerate(row_counts) if count >= _FULL_FOLDER_ROWS),
        default=0,
    )
    if (
        len(row_counts) - first_candidate > _FOLDER_COUNT_THRESHOLD
        and (offset := _find_compaction_start(row_counts[first_candidate:])) is not None
    ):
        txn.merge_folders(
            table_name, first_candidate + offset, lambda df: df.hint("rebalance")
        )


def _find_compaction_start(row_counts: list[int]) -> int | None:
    """Return the index of the oldest folder with fewer rows than all newer folders combined, or None."""
    return next(
        (
            index
            for index, count in enumerate(row_counts)
            if count < sum(row_counts[index + 1 :])
        ),
        None,
    )

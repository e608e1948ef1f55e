"""Write a stream to a table store, applying every micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltmart.incremental.upserts import compact_small_folders
from voltmart.sources.files import Location
from voltmart.sources.store import Transaction, TableStore
from voltmart.sources.tables import create_literal_table

_NO_BATCH_ID = -1


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a store's tables.

    The batch id is committed atomically with the batch's writes, so batches replayed after a restart are
    detected and skipped. The checkpoint is kept inside the store so that the two stay in sync.
    The small folders that batches add to the tables in `appends_to` are compacted periodically.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[Transaction, DataFrame], None]
    output_mode: str = "append"
    appends_to: Sequence[str] = ()

    def follow(self, store: TableStore, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every `interval` until the returned query is stopped."""
        return self._start(store, processingTime=interval)

    def catch_up(self, store: TableStore) -> None:
        """Process all currently available data, then return."""
        self._start(store, availableNow=True).awaitTermination()
        if store.current().note(self._progress) is None:
            # No data has arrived yet; apply an empty batch so that the tables exist for readers.
            with store.update() as txn:
                self.apply_batch(
                    txn,
                    create_literal_table(store.spark, [], self.stream.schema.toDDL()),
                )
                txn.set_note(self._progress, _NO_BATCH_ID)

    @property
    def _progress(self) -> str:
        return f"stream:{self.name}"

    def _start(self, store: TableStore, **trigger: str | bool) -> StreamingQuery:
        checkpoint = Location(store.spark, f"{store.root}/_streams/{self.name}")
        if (
            store.current().note(self._progress, _NO_BATCH_ID) != _NO_BATCH_ID
            and not checkpoint.exists()
        ):
            # Spark would restart batch ids at 0, and new batches would be skipped as replays.
            raise FileNotFoundError(
                f"The store holds batches of this stream, but {checkpoint.path} is gone"
            )

        def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= store.current().note(self._progress, _NO_BATCH_ID):
                # A stateful query commits its state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            with store.update() as txn:
                self.apply_batch(txn, batch)
                for table in self.appends_to:
                    compact_small_folders(txn, table)
                txn.set_note(self._progress, batch_id)

        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(apply_batch_once)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

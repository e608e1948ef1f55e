"""End-to-end pipeline from a raw CSV extract to exported results and chart tables."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltmart.domain import Eras
from voltmart.ingest.staging import validate_cells
from voltmart.plans.ingest import preprocess_extract, write_staging
from voltmart.plans.publish import export_analyses, write_charts
from voltmart.plans.rebuild import write_star
from voltmart.sources.csv_files import read_extract
from voltmart.sources.files import Location
from voltmart.sources.store import Transaction, TableStore
from voltmart.warehouse.eras import set_warehouse_eras, get_warehouse_eras
from voltmart.warehouse.star import Star

log = logging.getLogger(__name__)

_PROGRESS = "refresh"
_PREPROCESSED = "preprocessed"


@dataclass(frozen=True)
class Refresh:
    """A full refresh that writes the `preprocessed`, `warehouse` and `results` folders under `output_dir`.

    Each stage commits its progress in the same transaction as its tables. An interrupted run resumes at the
    first incomplete stage if rerun on the same, unchanged extract. Any other run starts from the beginning.
    If `eras` is omitted, the warehouse keeps its current eras.
    """

    spark: SparkSession
    extract_path: str
    output_dir: str
    short_names: DataFrame | None = None
    multiline: bool = False
    eras: Eras | None = None

    @property
    def warehouse_dir(self) -> str:
        return f"{self.output_dir}/warehouse"

    @property
    def results_dir(self) -> str:
        return f"{self.output_dir}/results"

    def run(self) -> dict[str, int]:
        """Run the pending stages and return the row count of every layer."""
        stages: dict[str, Callable[[Transaction], None]] = {
            "preprocess": self._preprocess,
            "stage": self._stage,
            "build": self._build,
            "export": self._export,
            "chart": self._chart,
        }
        store = TableStore(self.spark, self.warehouse_dir)
        fingerprint = Location(self.spark, self.extract_path).fingerprint()
        progress = store.current().note(_PROGRESS, {})
        can_resume = progress.get("extract") == fingerprint and progress["pending"]
        pending = progress["pending"] if can_resume else list(stages)
        for position, name in enumerate(pending, 1):
            log.info("Refresh: %s", name)
            with store.update() as txn:
                stages[name](txn)
                txn.set_note(
                    _PROGRESS, {"extract": fingerprint, "pending": pending[position:]}
                )
        snapshot = store.current()
        counts = snapshot.note(_PREPROCESSED)["rows"] | {
            name: snapshot.row_count(name) for name in snapshot.names()
        }
        log.info("Refreshed %s: %s", self.output_dir, counts)
        return counts

    def _preprocess(self, txn: Transaction) -> None:
        folder = f"{self.output_dir}/preprocessed/{uuid.uuid4().hex}"
        result = preprocess_extract(
            self.spark, self.extract_path, folder, self.multiline
        )
        row_counts = {
            "raw": result.shape_before[0],
            "preprocessed": result.shape_after[0],
        }
        txn.set_note(_PREPROCESSED, {"folder": folder, "rows": row_counts})

    def _stage(self, txn: Transaction) -> None:
        records = read_extract(
            self.spark, txn.note(_PREPROCESSED)["folder"], self.multiline
        )
        write_staging(txn, validate_cells(records, source=self.extract_path))

    def _build(self, txn: Transaction) -> None:
        set_warehouse_eras(txn, self.eras or get_warehouse_eras(txn))
        write_star(txn)

    def _export(self, txn: Transaction) -> None:
        export_analyses(Star.stored(txn), self.results_dir)

    def _chart(self, txn: Transaction) -> None:
        write_charts(txn, self.results_dir, self.short_names, get_warehouse_eras(txn))

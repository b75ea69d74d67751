"""Write-ahead log for recovering multi-step writes after an interruption."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from coldstore.operators.reuse import materialize_to_folder
from coldstore.sources.folders import Location

Result = TypeVar("Result")

_PENDING_MARKER = "_PENDING"
_RECOVERED_MARKER = "_RECOVERED"


class WriteAheadLog:
    """Persists rows before a job applies them and retains them until it completes."""

    def __init__(self, spark: SparkSession, log_dir: Location):
        self._spark = spark
        self._folder = log_dir

    def run(self, df: DataFrame, apply_fn: Callable[[DataFrame], Result]) -> Result:
        """Persist `df` and call `apply_fn` on the copy, which is retained only if interrupted."""
        with self._folder.work_folder() as entry:
            persisted_df = materialize_to_folder(entry, df)
            with entry.flagged(_PENDING_MARKER):
                return apply_fn(persisted_df)

    def recover(self, apply_fn: Callable[[DataFrame], Result]) -> list[Result]:
        """Replay all pending entries, oldest first. An entry may already be partially applied."""
        results = []
        for entry in self._unfinished():
            results.append(apply_fn(self._spark.read.parquet(str(entry / "rows"))))
            (entry / _RECOVERED_MARKER).touch()
        return results

    def pending(self) -> list[DataFrame]:
        """Return a DataFrame for each write that started but has not completed, oldest first."""
        return [
            self._spark.read.parquet(str(entry / "rows"))
            for entry in self._unfinished()
        ]

    def _unfinished(self) -> list[Location]:
        return [
            entry
            for entry in self._folder.children()
            if (entry / _PENDING_MARKER).exists()
            and not (entry / _RECOVERED_MARKER).exists()
        ]

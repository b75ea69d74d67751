"""Record training runs so that model metrics can be tracked over time."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from coldstore.sources.folders import Location, create_scratch_folder

log = logging.getLogger(__name__)


def record_run(
    spark: SparkSession,
    output_dir: str | None,
    metrics: Mapping[str, float | None],
    model: MLWritable | None = None,
) -> None:
    """Log hold-out metrics and save them, with any model, in a new subfolder of `output_dir`."""
    run_folder = Location(
        spark, output_dir or create_scratch_folder(spark)
    ).new_subfolder()
    if model is not None:
        model.save(str(run_folder / "model"))
    (run_folder / "quality.json").write_text(json.dumps(metrics))
    log.info("held-out quality %s, recorded in %s", metrics, run_folder)

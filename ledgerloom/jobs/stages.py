"""Checkpointing for resuming interrupted multi-stage jobs."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import exists, read_metadata_file, write_metadata_file
from ledgerloom.sources.tables import files_digest

logger = logging.getLogger(__name__)


class StageRunner:
    """Runs stages in order, skipping those already completed for the same input.

    A completed stage writes a marker file with its input fingerprint: the input file digest and settings for
    the first stage, or the previous stage's run ID for the others. Changing the input or rerunning a stage
    therefore invalidates all downstream stages. A failed stage leaves no valid marker and aborts the job.
    """

    def __init__(
        self, output: Output, input_dir: str, tables: Sequence[str], **settings: object
    ):
        self._output = output
        self._basis = f"{files_digest(output.spark, input_dir, *tables)} {settings}"

    def run(self, name: str, write: Callable[[], object]) -> None:
        """Call ``write`` to produce the output ``name`` (and possibly others), unless the stage is already complete."""
        spark = self._output.spark
        marker_path = self._output.path("_stages", name)
        stored_fingerprint, _, run_id = read_metadata_file(
            spark, marker_path
        ).rpartition("\n")
        if stored_fingerprint == self._basis and exists(spark, self._output.path(name)):
            logger.info("Stage %s is finished already", name)
        else:
            logger.info("Running stage %s", name)
            write_metadata_file(spark, marker_path, "")
            write()
            run_id = uuid.uuid4().hex
            write_metadata_file(spark, marker_path, f"{self._basis}\n{run_id}")
        self._basis = run_id

    def table(self, name: str, write: Callable[[], object]) -> DataFrame:
        """Run a stage that writes a Parquet table and return that table."""
        self.run(name, write)
        return self._output.read(name)

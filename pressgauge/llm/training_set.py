"""A resumable pipeline that builds and stores a training set from a data folder.

A completed run publishes three tables atomically:

- ``documents``: the output of the cleaning stages;
- ``sequences``: the token ids of each training sequence, as returned by :func:`packing.assemble_sequences`;
- ``placements``: the position of each document chunk within the sequences.

Until then, each stage checkpoints its output to the ``unfinished`` table, in a release labelled with the stage name
and a fingerprint of the input files.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64, zeroifnull

from pressgauge.llm import packing
from pressgauge.llm.queries import read_documents
from pressgauge.session import stage_with_cleanup, temporary_tables
from pressgauge.sources.store import TableStore

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels")


def build(
    stages: Sequence[tuple[str, Stage]], data_dir: str, store: TableStore
) -> DataFrame:
    """Run one or more named cleaning stages and a final packing stage, and return the stored ``placements``.

    Stages already completed on the same input files are skipped, so rerunning a completed pipeline recomputes nothing.
    After changing a stage, rename it or use a different store. A run deletes its own checkpoints once they are no
    longer needed; those left by an interrupted run are listed by the store's ``obsolete_releases``.
    """
    spark = store.spark
    stage_names = [name for name, _ in stages]
    fingerprint = _compute_fingerprint(spark, data_dir, stage_names)
    labels = [f"{name}-{fingerprint}" for name in stage_names]
    num_completed = (
        labels.index(store.newest_label()) + 1 if store.newest_label() in labels else 0
    )
    previous_release = None
    for label, (name, stage_fn) in list(zip(labels, stages))[num_completed:]:
        docs = (
            read_documents(spark, data_dir)
            if label == labels[0]
            else store.read("unfinished")
        )
        with temporary_tables(spark), store.release(label) as release:
            if label != labels[-1]:
                release.replace("unfinished", stage_fn(spark, docs, data_dir))
            else:
                chunks_df = stage_with_cleanup(
                    spark, partial(stage_fn, spark, docs, data_dir), "pieces"
                )
                release.replace("sequences", packing.assemble_sequences(chunks_df))
                release.replace("placements", chunks_df.drop("ids"))
                release.rename("unfinished", "documents")
        if previous_release and label != labels[-1]:
            previous_release.remove()
        previous_release = release
        log.info("stored the result of %s in %s", name, store.folder)
    return store.read("placements")


def _compute_fingerprint(
    spark: SparkSession, data_dir: str, stage_names: list[str]
) -> str:
    """Hash the stage names and input file metadata to detect changes to either. File contents are not read."""
    files_df = spark.read.load(
        [f"{data_dir}/{name}.parquet" for name in _INPUT_TABLES],
        "binaryFile",
        recursiveFileLookup=True,
    )
    metadata_hash = xxhash64(lit(stage_names), "path", "length", "modificationTime")
    return files_df.agg(F.hex(zeroifnull(bit_xor(metadata_hash)))).first()[0]

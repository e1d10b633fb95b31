"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the last
preserves its input columns, regardless of their names, so its output can be checkpointed and the run resumed from
there. All stages process texts of any length without truncation and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pressgauge.llm import language_id, packing, quality_rules, simhash, training_set
from pressgauge.llm.queries import (
    SEQUENCE_TOKENS,
    checksummed_chunks,
    quality_log_ratios,
)
from pressgauge.llm.suffix_dedup import without_repeats
from pressgauge.llm.tasks import limit_arrow_batch_size
from pressgauge.session import new_scratch_path
from pressgauge.sources.store import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled as high quality.

    Null and empty texts are dropped. Only the text is evaluated, so duplicate rows and rows with null ids are kept if
    their text passes. A text exactly at a threshold passes.
    """
    return quality_rules.filter_by_quality(docs, quality_log_ratios(docs, sf_dir))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is not confidently identified as one of the languages in the ``lang`` column.

    Texts with no letters, including null and empty ones, are dropped. Rows with a null ``lang`` or id are evaluated
    normally, duplicate rows get the same result, and a score exactly at the threshold passes.
    """
    limit_arrow_batch_size(spark)
    return language_id.keep_identified(docs, language_id.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each cluster of near-duplicates.

    Exact duplicate rows collapse to one. Null ids sort last, and ties on id are broken by a row hash.
    Texts with no words, including null and empty ones, form a single cluster.
    """
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that duplicate earlier text, and drop documents with no other content.

    Null and empty texts are unchanged, and duplicate rows get the same removals. Null ids sort last, and ties on id
    are broken by a text hash. The ``n_chars`` column is recomputed if present.
    """
    limit_arrow_batch_size(spark)
    deduplicated = without_repeats(docs, min_length=100)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ``ids``, to a training sequence.

    A null or empty text yields only the end token. Duplicate rows and rows with null ids are all packed. Chunks of
    equal length are ordered by a hash, and other input columns are dropped.
    """
    limit_arrow_batch_size(spark)
    placements = packing.pack(checksummed_chunks(docs), SEQUENCE_TOKENS)
    return placements.select(*placements.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return each chunk's placement in the sequences.

    Writes the cleaned ``documents``, the ``sequences`` and the ``placements`` to ``TableStore(spark, output)``. An
    interrupted run resumes after its last completed stage. If ``output`` is omitted, the store is created in a new
    ``training-set`` directory under the shared scratch directory, and its path is logged.
    """
    return training_set.build(
        STAGES,
        sf_dir,
        TableStore(spark, output or new_scratch_path(spark, "training-set")),
    )

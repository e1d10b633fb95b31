"""Topic modelling with a mixture of unigrams, fitted by expectation maximisation (Nigam et al., 2000).

Each document is assigned a single topic, which suits leads and headlines better than a mixed-membership model. The
model is a table with one row per word, so the vocabulary needs no cap. Documents are hash-partitioned into blocks of
bounded size. Several random initialisations are fitted on one block, and the best is then refined on all blocks: in
each iteration, a block receives the model rows for its vocabulary and returns updated counts. The blocks are written
once, bucketed and with integer-encoded terms, so each iteration reads them in place and shuffles only model rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pressgauge.functions.text import length_weight
from pressgauge.operators.word_mixture import MAX_ITERATIONS, TOLERANCE, Block
from pressgauge.session import (
    ScratchDirectory,
    ScratchTable,
    distribute_package,
    stage,
    stage_with_cleanup,
)
from pressgauge.sources.bucket_files import read_bucketed, write_bucketed

MAX_TOPICS = 128
WORDS_PER_BLOCK = 1_000_000

# Blocks are hashed to files, so extra files reduce collisions that would put two blocks in the same task.
_FILES_PER_BLOCK = 4
_ENCODED_TEXTS_SCHEMA = (
    "_row long, lot long, weight double, bucket long, numbers array<int>"
)


def with_topics(
    texts: DataFrame, words_col: str, k: int, num_starts: int = 4, seed: int = 0
) -> DataFrame:
    """Add each document's most likely ``topic``, from 0 to ``k - 1``, or null if the document has no words."""
    if not 1 <= k <= MAX_TOPICS:
        raise ValueError(f"k must lie between 1 and {MAX_TOPICS}, not {k}")
    distribute_package(texts.sparkSession)
    documents = stage(
        texts.withColumn("_row", monotonically_increasing_id()), "documents"
    )
    row_hash = xxhash64(*texts.columns).alias("lot")
    terms = array_distinct(words_col).alias("terms")
    non_empty = documents.filter(size(words_col) > 0).select("_row", row_hash, terms)
    total_terms = non_empty.agg(F.sum(size("terms"))).first()[0]
    if not total_terms:
        return documents.select(*texts.columns, lit(None).cast("int").alias("topic"))
    num_blocks = math.ceil(total_terms / WORDS_PER_BLOCK)
    bucketed = non_empty.withColumns(
        {"weight": length_weight("terms"), "bucket": pmod("lot", lit(num_blocks))}
    )
    assignments = stage_with_cleanup(
        texts.sparkSession,
        lambda: _fit_topic_model(
            *_store_blocks(bucketed, num_blocks), k, num_starts, seed
        ),
        "topics",
    )
    return documents.join(assignments, "_row", "left").select(*texts.columns, "topic")


def _store_blocks(bucketed: DataFrame, num_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Persist and return the encoded documents and the ``bucket, word`` vocabulary of each block.

    The ``numbers`` column holds indices into the block's sorted vocabulary.
    """
    spark = bucketed.sparkSession
    num_files = min(
        _FILES_PER_BLOCK * num_blocks,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    path = ScratchDirectory(spark, "topic-blocks").path
    write_bucketed(
        bucketed.repartition(num_files, "bucket")
        .groupBy("bucket")
        .applyInArrow(_encode_terms, _ENCODED_TEXTS_SCHEMA),
        path,
        num_files,
    )
    vocabularies = bucketed.select("bucket", explode("terms").alias("word")).distinct()
    return read_bucketed(spark, path, _ENCODED_TEXTS_SCHEMA, num_files), stage(
        vocabularies, "vocabularies"
    )


def _fit_topic_model(
    blocks: DataFrame, vocabularies: DataFrame, k: int, num_starts: int, seed: int
) -> DataFrame:
    """Fit the model and return ``_row, topic`` per document. Each model version is deleted once the next is written."""
    topic_cols = [f"topic_{index}" for index in range(k)]
    model_schema = ", ".join(
        ["word string", *(f"{name} double" for name in (*topic_cols, "likelihood"))]
    )

    def fit_random_start(documents: pa.Table, vocabulary: pa.Table) -> pa.Table:
        start_id = documents["start"][0]
        counts, log_likelihood = _to_block(documents.sort_by("lot")).search(
            k, [seed, start_id.as_py()]
        )
        block_model = _build_model_table(vocabulary, topic_cols, counts, log_likelihood)
        return block_model.append_column("start", pa.repeat(start_id, len(block_model)))

    def run_em_step(documents: pa.Table, block_model: pa.Table) -> pa.Table:
        block = _to_block(documents)
        posteriors, log_likelihood = block.chances(
            _to_count_matrix(block_model, topic_cols), np.array(topic_totals)
        )
        return _build_model_table(
            block_model, topic_cols, block.counts(posteriors), log_likelihood
        )

    def assign_topics(documents: pa.Table, block_model: pa.Table) -> pa.Table:
        posteriors, _ = _to_block(documents).chances(
            _to_count_matrix(block_model, topic_cols), np.array(topic_totals)
        )
        return pa.table(
            {
                "_row": documents["_row"],
                "topic": posteriors.argmax(axis=0).astype(np.int32),
            }
        )

    in_first_block = col("bucket") == vocabularies.agg(F.min("bucket")).first()[0]
    start_ids = explode(sequence(lit(1), lit(num_starts)))
    docs_by_start, vocab_by_start = (
        df.filter(in_first_block)
        .withColumn("start", start_ids)
        .repartitionById(num_starts, "start")
        .groupBy("start")
        for df in (blocks, vocabularies)
    )
    checkpoint = ScratchTable(
        docs_by_start.cogroup(vocab_by_start).applyInArrow(
            fit_random_start, f"{model_schema}, start int"
        ),
        "topic-starts",
    )
    best_start, _ = (
        checkpoint.rows.groupBy("start")
        .sum("likelihood")
        .orderBy(desc("sum(likelihood)"), "start")
        .first()
    )
    model = checkpoint.rows.filter(col("start") == best_start)

    prev_mean_log_likelihood = math.inf
    for _ in range(MAX_ITERATIONS):
        *topic_totals, log_likelihood = model.agg(
            *map(F.sum, topic_cols), F.sum("likelihood")
        ).first()
        cogrouped = blocks.groupBy("bucket").cogroup(
            vocabularies.join(model, "word", "left").groupBy("bucket")
        )
        if (
            abs(log_likelihood / sum(topic_totals) - prev_mean_log_likelihood)
            <= TOLERANCE
        ):
            return cogrouped.applyInArrow(assign_topics, "_row long, topic int")
        prev_mean_log_likelihood = log_likelihood / sum(topic_totals)
        counts = cogrouped.applyInArrow(run_em_step, model_schema)
        prev_checkpoint = checkpoint
        checkpoint = ScratchTable(
            counts.groupBy("word").sum().toDF(*counts.columns), "topic-model"
        )
        prev_checkpoint.remove()
        model = checkpoint.rows
    raise ArithmeticError(f"the topics did not converge in {MAX_ITERATIONS} passes")


def top_words_per_topic(texts: DataFrame, words_col: str, k: int) -> DataFrame:
    """Return ``topic, top_words`` with the ``k`` most distinctive words of each topic, separated by spaces."""
    counts = (
        texts.withColumn("word", explode(array_distinct(words_col)))
        .groupBy("topic", "word")
        .count()
    )
    # Multiplying the count by the topic's share of the word favours words that are both frequent and exclusive.
    scored = counts.withColumn(
        "score", F.pow("count", 2) / F.sum("count").over(Window.partitionBy("word"))
    )
    rank_window = Window.partitionBy("topic").orderBy(desc("score"), "word")
    ranked = scored.withColumn("rank", row_number().over(rank_window))
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        ranked.filter(col("rank") <= k)
        .groupBy("topic")
        .agg(array_join(sorted_words, " ").alias("top_words"))
    )


def _encode_terms(texts: pa.Table) -> pa.Table:
    """Replace each term with its index in the block's sorted vocabulary."""
    terms = texts["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    term_ids = (
        pc.subtract(pc.rank(encoded.dictionary), 1)
        .cast(pa.int32())
        .take(encoded.indices)
    )
    return texts.drop_columns("terms").append_column(
        "numbers", pa.ListArray.from_arrays(terms.offsets, term_ids)
    )


def _to_block(texts: pa.Table) -> Block:
    term_ids = texts["numbers"].combine_chunks()
    flat_term_ids = term_ids.flatten().to_numpy().astype(np.intp)
    return Block(
        flat_term_ids, term_ids.value_lengths().to_numpy(), texts["weight"].to_numpy()
    )


def _build_model_table(
    vocabulary: pa.Table,
    topic_cols: list[str],
    counts: np.ndarray,
    log_likelihood: float,
) -> pa.Table:
    """Build a block's model rows. Only the first holds the log likelihood, so a sum counts each block once."""
    log_likelihoods = np.zeros(len(vocabulary))
    log_likelihoods[0] = log_likelihood
    return pa.table(
        [vocabulary["word"].sort(), *counts, log_likelihoods],
        ["word", *topic_cols, "likelihood"],
    )


def _to_count_matrix(block_model: pa.Table, topic_cols: list[str]) -> np.ndarray:
    """Return the topic-by-word counts, sorted by word. Out-of-vocabulary words get zeros, so they favour no topic."""
    sorted_model = block_model.sort_by("word")
    return np.stack(
        [sorted_model[topic].fill_null(0).to_numpy() for topic in topic_cols]
    )

"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from pressgauge.llm.columns import (
    id_sort_key,
    is_unique_key,
    let,
    text_or_empty,
    text_tiebreaker,
    unwrap_rows,
    words,
    wrap_rows,
)
from pressgauge.llm.components import propagate_component_min
from pressgauge.llm.hamming_trie import spanning_links
from pressgauge.llm.tasks import frees_memory
from pressgauge.operators.ordering import latest_per_key
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import distribute_package, stage

_HASHES_PER_STEP = (1 << 16) - 1
_KEY = ["doc", "variant"]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``: the bits set in over half of the XXH64 hashes (seed 42) of the shingles of ``text``.

    ASCII letters are lowercased, and a shingle is ``shingle_words`` consecutive words joined by spaces. Duplicate
    shingles all count. A shorter text forms a single shingle, and a null or blank text has a fingerprint of zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return concat_ws(
                " ", *(get(tokens, start + offset) for offset in range(shingle_words))
            )

        starts = sequence(lit(0), greatest(size(tokens) - shingle_words, lit(0)))
        hashes = transform(starts, lambda start: xxhash64(build_shingle(start)))
        return when(size(tokens) > 0, hashes).otherwise(array())

    distribute_package(docs.sparkSession)
    tokens = words(translate(text_or_empty(), ascii_uppercase, ascii_lowercase))
    # Spark cannot evaluate nested lambdas in a Python UDF argument, so compute the hashes in a generator first.
    hashed = wrap_rows(docs, hashes=explode(array(let(tokens, hash_shingles))))
    return unwrap_rows(hashed, fingerprint=arrow_udf(_majority_bits, "long")("hashes"))


@frees_memory
def _majority_bits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for row, hashes in enumerate(batch.to_numpy(zero_copy_only=False)):
            for start in range(0, len(hashes), _HASHES_PER_STEP):
                bits = np.unpackbits(
                    hashes[start : start + _HASHES_PER_STEP].view(np.uint8)
                )
                bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority = 2 * bit_counts > batch.value_lengths().to_numpy()[:, None]
        yield pa.array(np.packbits(majority).view(np.int64))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row; other columns are ignored.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Texts are never truncated, and blank
    texts are linked like any others. Duplicate rows and ids are preserved. Empty input returns an empty DataFrame.
    """
    groups = _with_representatives(docs, shingle_words, max_distance)
    return groups.select(
        "own.doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash, then by row hash.
    """
    groups = _with_representatives(docs, shingle_words, max_distance)
    duplicates = groups.filter(
        "own.doc <> leader.doc OR own.variant <> leader.variant"
    ).select("own.doc", "own.variant")
    keyed_docs = wrap_rows(docs, doc=id_sort_key(), variant=text_tiebreaker())
    deduped = keyed_docs.join(broadcast_if_small(duplicates), _KEY, "left_anti")
    if not is_unique_key(docs, "doc_id"):
        deduped = latest_per_key(
            deduped.withColumn("lot", xxhash64(col("row").cast("string"))), _KEY, "lot"
        )
    return unwrap_rows(deduped)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint (``node``), its key (``own``) and its group representative's key (``leader``).

    Rows with identical fingerprints share a single graph node.
    """
    doc_key = struct(
        id_sort_key().alias("doc"), text_tiebreaker().alias("variant"), "doc_id"
    ).alias("own")
    fingerprints = with_fingerprints(docs.select(doc_key, "text"), shingle_words)
    fingerprints = stage(
        fingerprints.select("own", col("fingerprint").alias("node")), "fingerprints"
    )
    nodes = stage(
        fingerprints.groupBy("node").agg(F.min("own").alias("leader")),
        "distinct-fingerprints",
    )
    representatives = propagate_component_min(
        nodes, spanning_links(nodes, max_distance), "leader"
    )
    # Materialize before joining so Spark can split skewed partitions when many documents share a fingerprint.
    return fingerprints.join(stage(representatives, "leaders"), "node")

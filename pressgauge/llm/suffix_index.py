"""An incremental index of sparse suffix arrays, maintained with the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-scanned against every level for long matches and
then added to the index. Two levels with the same number of batches are merged, so n batches produce at most
log2(n) + 1 levels and a suffix is rewritten at most log2(n) times.

The arrays are sampled with minimizers (Grabowski and Raniszewski, 2015). Every window of ``min_length`` bytes
selects, based only on its content, one suffix that starts in it: its anchor. Equal windows therefore have anchors with
the same prefix (``head``, the first ``head_length`` bytes), so no repeated window can be missed. Suffixes are
sorted by prefix, and each array is hash-partitioned so that equal prefixes share a bucket. A task
holds one bucket in memory at a time, so the buckets are split whenever the corpus outgrows them.

Levels are stored as bucketed files, which each task reads directly. Only the new batch's suffixes are
shuffled, regardless of the size of the index.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from pressgauge.llm import parcels
from pressgauge.llm.columns import id_sort_key, text_or_empty, text_tiebreaker
from pressgauge.llm.tasks import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    frees_memory,
    choose_group_count,
    run_start_mask,
    hash_integers,
)
from pressgauge.session import ScratchDirectory, distribute_package, stage
from pressgauge.sources.bucket_files import read_bucketed, write_bucketed
from pressgauge.sources.store import TableStore

# The `place` field packs an anchor's position, then its offsets from the first and last windows that selected it.
OFFSET_BITS = 16

# Approximate upper bound on the text whose suffixes are stored in one bucket.
TEXT_BYTES_PER_BUCKET = 12 << 20

# Above this many buckets, each file holds several. Spark limits a table to 100,000 buckets.
_MAX_FILES = 1 << 16

_TEXTS_SCHEMA = "doc long, variant long, text string"
_MATCHES_SCHEMA = "doc long, variant long, place long, head long"
_SCAN_RESULT_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "tag": pa.int32(), "records": pa.binary()}
    | dict.fromkeys(["doc", "variant", "place", "head"], pa.int64())
)

# Tags for blocks that belong to no level. A level's blocks are tagged with its rank, starting at 0.
_MATCHED_IN_TASK, _NEW_RUN = -2, -1

_SLICE_BITS = 17
_SUFFIXES_PER_RUN = 300_000


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


@dataclass(frozen=True)
class IndexLayout:
    """Configuration shared by all suffix arrays in an index."""

    min_length: int
    head_length: int
    buckets: int
    unique_ids: bool

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.min_length - self.head_length

    @property
    def files(self) -> int:
        """The number of files, and tasks, that a level's buckets are distributed over."""
        return min(self.buckets, _MAX_FILES)

    @property
    def suffix(self) -> np.dtype:
        """The dtype of a suffix array entry. ``matched`` is set once the entry is reported as sharing its prefix."""
        position_fields = [("doc", "<i8"), ("variant", "<i8"), ("place", "<i8")]
        return np.dtype(
            [("head", f"S{self.head_length}"), *position_fields, ("matched", "?")]
        )

    def document_key(self) -> dict[str, Column]:
        """Return the key columns that identify a document and define the corpus order."""
        return {
            "doc": id_sort_key(),
            "variant": lit(0).cast("long") if self.unique_ids else text_tiebreaker(),
        }

    def keyed_texts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc, variant, text`` for the documents that are long enough to match."""
        key_columns = [
            column.alias(name) for name, column in self.document_key().items()
        ]
        return docs.select(*key_columns, text_or_empty().alias("text")).filter(
            octet_length("text") >= self.min_length
        )


class SuffixIndex:
    """Incremental index that finds anchors with a shared prefix. Batches may be added in any order."""

    def __init__(self, spark: SparkSession, layout: IndexLayout, text_bytes: int = 0):
        self.layout = layout
        self._spark, self._text_bytes = spark, text_bytes
        self._levels: dict[int, DataFrame] = {}
        self._own_folders: dict[int, ScratchDirectory] = {}
        # The first element of each list is the data persisted as of the last save or load.
        self._texts = [spark.createDataFrame([], _TEXTS_SCHEMA).limit(0)]
        self._matches = [spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
        self._saved_layout: list[str] | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        expected_bytes: int,
        min_length: int = 100,
        unique_ids: bool = False,
    ) -> "SuffixIndex":
        """Create an empty index sized to hold ``expected_bytes`` of text before its buckets must be split.

        The index is smaller with ``unique_ids``, where the caller guarantees that no id is null or duplicated across
        all batches.
        """
        if not 8 <= min_length <= 1000:
            raise ValueError("min_length must be from 8 to 1000 bytes")
        num_buckets = choose_group_count(spark, expected_bytes, TEXT_BYTES_PER_BUCKET)
        return cls(
            spark,
            IndexLayout(
                min_length,
                max(8, min(min_length // 4 + 3, 32)),
                num_buckets,
                unique_ids,
            ),
        )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level."""
        return [1 << rank for rank in sorted(self._levels)]

    @property
    def matches(self) -> DataFrame:
        """``doc, variant, place`` and the prefix hash (``head``) of each anchor that shares its prefix with another."""
        return reduce(DataFrame.unionByName, self._matches)

    @property
    def texts(self) -> DataFrame:
        """``doc, variant, text`` of the indexed documents, excluding those too short to match."""
        return reduce(DataFrame.unionByName, self._texts)

    def add(self, batch_df: DataFrame, text_bytes: int | None = None) -> None:
        """Index a batch of ``doc_id, text`` rows, record their matches and merge levels as needed.

        The batch must remain readable until the index is saved. Pass an estimate of its ``text_bytes`` to avoid an
        extra scan to compute the size.
        """
        distribute_package(self._spark)
        self._text_bytes += (
            total_text_bytes(batch_df) if text_bytes is None else text_bytes
        )
        self._split_full_buckets()
        layout = self.layout
        texts = self.layout.keyed_texts(batch_df)
        rank = next(rank for rank in count() if rank not in self._levels)
        router = parcels.ShuffleRouter(layout.suffix, layout.buckets)
        deduped_df = (
            texts if layout.unique_ids else texts.dropDuplicates(["doc", "variant"])
        )
        sorted_runs = router.deliver(
            deduped_df.mapInArrow(
                lambda rows: _build_sorted_runs(rows, layout, router),
                parcels.BLOCK_SCHEMA,
            )
        )
        scan_results = parcels.map_partitioned_buckets(
            reduce(
                DataFrame.union,
                self._levels.values(),
                sorted_runs.repartition(layout.files, "bucket"),
            ),
            layout.suffix,
            lambda bucket, records: _scan_and_merge(bucket, records, layout, rank),
            f"{parcels.BLOCK_SCHEMA}, {_MATCHES_SCHEMA}",
        )
        scratch_dir = ScratchDirectory(self._spark, "suffix-level")
        write_bucketed(scan_results, scratch_dir.path, layout.files)
        new_matches = (
            self._spark.read.schema(_MATCHES_SCHEMA)
            .parquet(scratch_dir.path)
            .filter("doc IS NOT NULL")
        )
        self._matches.append(stage(new_matches, "suffix-matches"))
        self._texts.append(texts)
        self._drop_levels(list(range(rank)))
        self._adopt_level(rank, scratch_dir)

    def save(self, folder: str) -> None:
        """Save the index to ``folder``, so that a later job can :meth:`load` it and add more batches.

        If the folder holds the version that was last saved or loaded, only new levels, matches and texts are written.
        The save is atomic: an interrupted job leaves the previously saved index unchanged.
        """
        store = TableStore(self._spark, folder)
        is_incremental = store.parts("layout") == self._saved_layout
        metadata = asdict(self.layout) | {
            "text_bytes": self._text_bytes,
            "batches": sum(self.level_sizes),
        }
        with store.release() as release:
            unchanged_levels = {
                f"level-{rank}"
                for rank in self._levels
                if is_incremental and rank not in self._own_folders
            }
            for name in {
                name for name in release.tables if name.startswith("level-")
            } - unchanged_levels:
                release.drop(name)
            for rank, level in self._levels.items():
                if f"level-{rank}" not in unchanged_levels:
                    partitioned_df = level.repartition(self.layout.files, "bucket")
                    write_bucketed(
                        partitioned_df,
                        release.reserve(f"level-{rank}"),
                        self.layout.files,
                    )
            for name, parts in {"texts": self._texts, "matches": self._matches}.items():
                if not is_incremental:
                    release.replace(name, reduce(DataFrame.unionByName, parts))
                elif parts[1:]:
                    release.append(name, reduce(DataFrame.unionByName, parts[1:]))
            release.replace(
                "layout", self._spark.createDataFrame(pa.Table.from_pylist([metadata]))
            )
        self._continue_from(store, metadata["batches"])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SuffixIndex":
        """Load a saved index. The folder is not modified until the index is saved to it again."""
        store = TableStore(spark, folder)
        metadata = store.read("layout").first().asDict()
        text_bytes = metadata.pop("text_bytes")
        num_batches = metadata.pop("batches")
        index = cls(spark, IndexLayout(**metadata), text_bytes)
        index._continue_from(store, num_batches)
        return index

    def finish(self) -> None:
        """Free the levels' storage after the last batch has been added. The matches remain available."""
        self._drop_levels(list(self._levels))

    def _split_full_buckets(self) -> None:
        """Double the bucket count until the text fits, so levels are rewritten only once per doubling of the corpus."""
        num_buckets = self.layout.buckets
        while num_buckets * TEXT_BYTES_PER_BUCKET < self._text_bytes:
            num_buckets *= 2
        if num_buckets == self.layout.buckets:
            return
        layout = replace(self.layout, buckets=num_buckets)
        rebucket = partial(_split_packed_records, layout=layout)
        scratch_dirs = {
            rank: ScratchDirectory(self._spark, "suffix-level") for rank in self._levels
        }
        for rank, scratch_dir in scratch_dirs.items():
            partitioned_df = (
                self._levels[rank]
                .mapInArrow(rebucket, parcels.BLOCK_SCHEMA)
                .repartition(layout.files, "bucket")
            )
            write_bucketed(partitioned_df, scratch_dir.path, layout.files)
        self._drop_levels(list(scratch_dirs))
        self.layout = layout
        for rank, scratch_dir in scratch_dirs.items():
            self._adopt_level(rank, scratch_dir)

    def _continue_from(self, store: TableStore, batches: int) -> None:
        self._drop_levels(list(self._levels))
        ranks = (rank for rank in range(batches.bit_length()) if batches >> rank & 1)
        self._levels = {
            rank: self._read_level(*store.parts(f"level-{rank}")) for rank in ranks
        }
        self._texts, self._matches = [store.read("texts")], [store.read("matches")]
        self._saved_layout = store.parts("layout")

    def _adopt_level(self, rank: int, folder: ScratchDirectory) -> None:
        self._levels[rank], self._own_folders[rank] = (
            self._read_level(folder.path),
            folder,
        )

    def _read_level(self, path: str) -> DataFrame:
        return read_bucketed(
            self._spark, path, parcels.BLOCK_SCHEMA, self.layout.files
        ).filter("tag IS NOT NULL")

    def _drop_levels(self, ranks: list[int]) -> None:
        for rank in ranks:
            del self._levels[rank]
            if rank in self._own_folders:
                self._own_folders.pop(rank).remove()


def _split_packed_records(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tag, block in zip(batch["tag"].to_pylist(), batch["records"]):
            suffixes = parcels.unpack(block.as_py(), layout.suffix)
            yield parcels.pack(suffixes, _hash_prefixes(suffixes) % layout.buckets, tag)


@frees_memory
def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, route: parcels.ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Build sorted runs of a task's anchors. Equal prefixes are matched and combined map-side to avoid bucket skew."""
    anchors = (
        suffixes for batch in batches for suffixes in _extract_anchors(batch, layout)
    )
    for suffixes in parcels.coalesce_arrays(anchors, _SUFFIXES_PER_RUN):
        sorted_run, matched = _merge_suffix_arrays([suffixes])
        yield route.send(sorted_run, _hash_prefixes(sorted_run), _NEW_RUN)
        yield route.send(
            matched,
            hash_integers(matched["doc"] ^ matched["variant"]),
            _MATCHED_IN_TASK,
        )


def _extract_anchors(
    batch: pa.RecordBatch, layout: IndexLayout
) -> Iterator[np.ndarray]:
    """Yield the anchors of all windows contained in a single text, one slice of the batch's bytes at a time."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    doc_ids = batch["doc"].to_numpy()
    variants = batch["variant"].to_numpy()
    for base in range(
        0, len(data) - layout.min_length + 1, (1 << _SLICE_BITS) - layout.min_length + 1
    ):
        minimizers = _find_minimizers(data[base : base + (1 << _SLICE_BITS)], layout)
        is_run_start = run_start_mask(minimizers)
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(minimizers)]))]
            - base
        ] = True
        first_window = np.flatnonzero(is_run_start) + base
        row_indices = np.searchsorted(offsets, first_window, "right") - 1
        last_window = np.minimum(
            np.append(first_window[1:], base + len(minimizers)) - 1,
            offsets[row_indices + 1] - layout.min_length,
        )
        first_window, last_window, row_indices = (
            values[first_window <= last_window]
            for values in (first_window, last_window, row_indices)
        )
        anchor = minimizers[first_window - base].astype(np.int64) + base

        suffixes = np.zeros(len(anchor), layout.suffix)
        suffixes["head"] = parcels.as_strings(
            sliding_window_view(data, layout.head_length)[anchor]
        )
        suffixes["doc"], suffixes["variant"] = (
            doc_ids[row_indices],
            variants[row_indices],
        )
        suffixes["place"] = (
            (anchor - offsets[row_indices]) << OFFSET_BITS | anchor - first_window
        ) << OFFSET_BITS | anchor - last_window
        yield suffixes


def _find_minimizers(data: np.ndarray, layout: IndexLayout) -> np.ndarray:
    """Return each window's minimizer: the first position within ``reach`` whose eight bytes have the lowest hash."""
    num_positions = len(data) - layout.head_length + 1
    position_mask = np.uint64((1 << _SLICE_BITS) - 1)
    min_hashes = np.ndarray(num_positions, "<u8", data, strides=1) * GOLDEN_RATIO_64
    min_hashes &= ~position_mask
    min_hashes |= np.arange(num_positions, dtype=np.uint64)
    window_size = 1
    while window_size <= layout.reach:
        step = min(window_size, layout.reach + 1 - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size += step
    return min_hashes & position_mask


def _merge_suffix_arrays(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a merged, sorted array deduplicated by prefix, and the suffixes newly found to share a prefix."""
    suffixes = parcels.join(arrays)
    # NumPy's stable string sort merges runs that are already sorted.
    suffixes = suffixes.take(np.argsort(suffixes["head"], kind="stable"))
    is_run_start = run_start_mask(suffixes["head"])
    has_match = ~(is_run_start & np.roll(is_run_start, -1))
    newly_matched = suffixes.compress(has_match & ~suffixes["matched"])
    suffixes["matched"] |= has_match
    return suffixes.compress(is_run_start), newly_matched


def _scan_and_merge(
    bucket: int, records: parcels.TaggedRecords, layout: IndexLayout, rank: int
) -> Iterator[pa.RecordBatch]:
    """Build one bucket of the batch's suffix array, scan it against the levels, and merge it with those below ``rank``."""
    batch_suffixes = np.zeros(0, layout.suffix)
    parts_by_level = defaultdict(list)
    for tag, parts in parcels.group_by_tag(records):
        if tag == _MATCHED_IN_TASK:
            yield from (
                _build_match_batch(bucket, matched)
                for matched in parcels.coalesce_arrays(parts, _SUFFIXES_PER_RUN)
            )
        elif tag == _NEW_RUN:
            for sorted_runs in parcels.coalesce_arrays(parts, _SUFFIXES_PER_RUN):
                batch_suffixes, matched = _merge_suffix_arrays(
                    [batch_suffixes, sorted_runs]
                )
                yield _build_match_batch(bucket, matched)
        else:
            parts_by_level[tag] += parts
    levels = {
        tag: _merge_suffix_arrays(parts_by_level.pop(tag))[0]
        for tag in sorted(parts_by_level)
    }

    # Lower levels are newer and were already scanned against the higher ones, so a prefix lookup can stop at its first match.
    unmatched_indices = np.arange(len(batch_suffixes))
    for level in levels.values():
        prefixes = batch_suffixes["head"][unmatched_indices]
        candidates = level.take(np.searchsorted(level["head"], prefixes), mode="clip")
        is_match = candidates["head"] == prefixes
        pairs = parcels.join(
            [
                batch_suffixes.take(unmatched_indices[is_match]),
                candidates.compress(is_match),
            ]
        )
        yield _build_match_batch(bucket, pairs.compress(~pairs["matched"]))
        batch_suffixes["matched"][unmatched_indices[is_match]] = True
        unmatched_indices = unmatched_indices[~is_match]

    merged, _ = _merge_suffix_arrays(
        [batch_suffixes, *(level for tag, level in levels.items() if tag < rank)]
    )
    level = parcels.pack(merged, bucket, rank)
    yield _build_result_batch(len(level), dict(zip(level.column_names, level.columns)))


def _hash_prefixes(suffixes: np.ndarray) -> np.ndarray:
    return parcels.hash_rows(parcels.as_byte_matrix(suffixes["head"]))


def _build_match_batch(bucket: int, suffixes: np.ndarray) -> pa.RecordBatch:
    columns = {name: suffixes[name].copy() for name in ("doc", "variant", "place")}
    columns |= {
        "head": _hash_prefixes(suffixes).view(np.int64),
        "bucket": np.full(len(suffixes), bucket, np.int32),
    }
    return _build_result_batch(len(suffixes), columns)


def _build_result_batch(rows: int, columns: dict) -> pa.RecordBatch:
    """Build a batch in the output schema shared by matches and blocks, filling missing columns with nulls."""
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(rows, field.type)
        for field in _SCAN_RESULT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SCAN_RESULT_SCHEMA)

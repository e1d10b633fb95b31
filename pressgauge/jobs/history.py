"""Maintain article version history (SCD Type 2) from snapshots that may arrive out of order or more than once.

A version is a run of consecutive snapshots of an article with the same publisher, title, content and top flag. A late
snapshot can split a version and renumber all later ones, so the store retains the data needed to recompute them:

- ``readings``: the timestamp, total engagement and state hash of every snapshot;
- ``states``: the tracked columns per article and state hash, so texts are stored once rather than once per snapshot;
- ``versions`` and ``revisions``: the history itself. Each batch appends its changed versions to ``revisions``,
  which takes precedence. Revisions are compacted into ``versions`` once they grow large.

Adding snapshots never reduces the number of versions, so revisions are always upserts and never deletes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, to_json, unhex

from pressgauge.jobs.refresh import needs_compaction
from pressgauge.operators.key_filter import filter_by_ids
from pressgauge.operators.ordering import latest_per_key
from pressgauge.operators.runs import find_runs
from pressgauge.operators.sizing import broadcast_if_small, broadcast_stored_if_small
from pressgauge.plans.articles import exact_total
from pressgauge.session import stage, temporary_tables
from pressgauge.sources.store import TableStore

TRACKED_COLUMNS = ("source_name", "title", "content", "top_article")

_VERSION_KEY = ["news_id", "version"]
_STATE_KEY = ["news_id", "state"]
_READINGS_SCHEMA = (
    "news_id long, collected_at timestamp_ntz, state binary, total decimal(23)"
)
_STATES_SCHEMA = "news_id long, state binary, source_name string, title string, content string, top_article int"
_VERSIONS_SCHEMA = (
    "news_id long, version int, state binary, n_readings long, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "gain long, revision long"
)


def record_readings(batch: DataFrame, store: TableStore) -> None:
    """Apply a batch of snapshots to the version history. A batch with no new snapshots is a no-op.

    Only articles with a new snapshot are recomputed, and their stored texts are not read.
    """
    hashed = batch.withColumn(
        "state", unhex(sha2(to_json(struct(*TRACKED_COLUMNS)), 256))
    )
    snapshots = hashed.select(
        "news_id", "collected_at", "state", exact_total().alias("total")
    )
    states = hashed.select(*_STATE_KEY, *TRACKED_COLUMNS)
    # Snapshots cover recent articles, whose ids are clustered, so a range filter skips most of the stored data.
    in_id_range = col("news_id").between(
        *batch.agg(F.min("news_id"), F.max("news_id")).first()
    )
    with temporary_tables(store.spark):
        existing = stage(
            filter_by_ids(
                store.read("readings", _READINGS_SCHEMA).filter(in_id_range),
                batch,
                "news_id",
            ),
            "readings",
        )
        new_snapshots = stage(
            snapshots.distinct().join(
                existing, ["news_id", "collected_at"], "left_anti"
            ),
            "new-readings",
        )
        if new_snapshots.isEmpty():
            return
        _compact_if_needed(store)
        versions = _build_versions(
            filter_by_ids(existing, new_snapshots, "news_id").union(new_snapshots)
        )
        stored_versions = (
            store.read("versions", _VERSIONS_SCHEMA)
            .union(store.read("revisions", _VERSIONS_SCHEMA))
            .filter(in_id_range)
        )
        previous_versions = latest_per_key(
            filter_by_ids(stored_versions, new_snapshots, "news_id"),
            _VERSION_KEY,
            "revision",
        )
        with store.release() as txn:
            txn.append("readings", new_snapshots)
            new_states = states.join(
                broadcast_if_small(existing.select(*_STATE_KEY).distinct()),
                _STATE_KEY,
                "left_anti",
            )
            txn.append("states", new_states.dropDuplicates(_STATE_KEY))
            changed_versions = versions.subtract(previous_versions.drop("revision"))
            txn.append(
                "revisions",
                changed_versions.withColumn("revision", lit(txn.number).cast("long")),
            )


def article_versions(store: TableStore) -> DataFrame:
    """Return one row per article ``version``, numbered from 1, with its tracked columns and ``n_readings``.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current version. ``gain`` is the
    change in total engagement over that interval, or up to the latest snapshot for the current version. It is null
    if a counter is missing at either endpoint.
    """
    joined = _current_versions(store).join(
        broadcast_stored_if_small(store.read("states", _STATES_SCHEMA)), _STATE_KEY
    )
    return joined.select(
        *_VERSION_KEY, *TRACKED_COLUMNS, "n_readings", "valid_from", "valid_to", "gain"
    )


def _build_versions(snapshots: DataFrame) -> DataFrame:
    end_snapshot = coalesce("next", "last")
    return find_runs(snapshots, "news_id", "collected_at", "state").select(
        "news_id",
        col("number").cast("int").alias("version"),
        "first.state",
        col("length").alias("n_readings"),
        col("first.collected_at").alias("valid_from"),
        col("next.collected_at").alias("valid_to"),
        (end_snapshot["total"] - col("first.total")).try_cast("long").alias("gain"),
    )


def _current_versions(store: TableStore) -> DataFrame:
    revisions = store.read("revisions", _VERSIONS_SCHEMA)
    revised_keys = broadcast_if_small(revisions.select(*_VERSION_KEY))
    unchanged = store.read("versions", _VERSIONS_SCHEMA).join(
        revised_keys, _VERSION_KEY, "left_anti"
    )
    return latest_per_key(revisions, _VERSION_KEY, "revision").union(unchanged)


def _compact_if_needed(store: TableStore) -> None:
    if needs_compaction(store, "versions", "revisions", _VERSIONS_SCHEMA):
        with store.release("merge") as txn:
            txn.replace("versions", _current_versions(store))
            txn.drop("revisions")

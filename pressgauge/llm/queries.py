"""Queries that run each corpus operator on a full table in a data folder, replacing large outputs with digests."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    transform,
)

from pressgauge.llm import (
    chat_format,
    fill_in_middle,
    language_id,
    merkle,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
)
from pressgauge.llm.bpe import Codec, tokenizer_file
from pressgauge.llm.columns import text_or_empty
from pressgauge.llm.embedding_dedup import near_duplicate_vectors
from pressgauge.llm.hilbert_shards import assign_shards
from pressgauge.llm.suffix_dedup import remove_repeats
from pressgauge.llm.warc import Archive, resolve_revisits
from pressgauge.operators.key_filter import flag_ids
from pressgauge.session import new_scratch_path, stage
from pressgauge.sources.tables import use_every_core

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 24

# DuckDB reference query for archived_pages.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, first(page_id) OVER copies AS response,
           strlen(payload) >= 1000 AND row_number() OVER copies > 1 AS revisits
    FROM payloads
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, response, NULL) AS refers_to
FROM ranked
"""

# DuckDB reference query for infilling_examples.
INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [CAST('0x' || sha256(concat('7:', doc_id))[place:place + 7] AS BIGINT) FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[:low], ''), '') AS prefix,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is a single small file."""
    return use_every_core(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")


def quality_log_ratios(docs: DataFrame, folder: str) -> list[int]:
    """Fit the n-gram model for the quality rules, using documents marked good in ``labels`` as the trusted set."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    flagged = flag_ids(
        docs.select("doc_id", "text"), labels.filter("quality = 1"), "doc_id", "good"
    )
    return quality_rules.fit_log_ratios(flagged, col("good"))


def checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, and add a checksum of each chunk's token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, Codec(docs.sparkSession, tokenizer_file(TOKENIZER)), SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a fold by hashing its id. Null ids get a null fold and are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating 100-byte substrings, keeping first occurrences."""
    deduplicated = remove_repeats(
        read_documents(spark, folder).select("doc_id", "text"), min_length=100
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of the documents from training."""
    docs = read_documents(spark, folder)
    predicted = language_id.predict(
        docs.select("doc_id", "text"),
        language_id.fit(docs.filter(_assign_fold(5) != 0)),
    )
    return predicted.select(
        "doc_id", _assign_fold(5).eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack(
        checksummed_chunks(read_documents(spark, folder)).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and keep the first of each group."""
    return near_duplicate_vectors(
        spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.9
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    round_trip = Codec(spark, tokenizer_file(TOKENIZER)).round_trip(text_or_empty())
    return (
        read_documents(spark, folder)
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document by heuristic rules and by n-gram similarity to the documents labelled good."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return quality_rules.evaluate_quality(docs, quality_log_ratios(docs, folder)).drop(
        "text"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, clustered by language, source and size."""
    content = text_or_empty().cast("binary")
    size = (length(content).cast("long") + 8).alias("size")
    checksum = crc32(content).alias("text_crc32")
    metadata = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "lang", "source", size, checksum
    )
    return assign_shards(metadata, ["lang", "source", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality line by line, holding out a third of the labels from training."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(_assign_fold(3) != 1)
    sample = quality_classifier.labelled_sample(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    scored = quality_classifier.score(docs, quality_classifier.fit(sample))
    return scored.select(
        "doc_id", _assign_fold(3).eqNullSafe(1).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by SimHash of three-word shingles, linking fingerprints within Hamming distance 3."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared scratch folder, then read it back and list its records."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive = Archive(spark, new_scratch_path(spark, "archive")).write(
        spark.read.parquet(f"{folder}/pages.parquet"), now
    )
    records = resolve_revisits(stage(archive.read().drop("payload"), "records"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows, parse the result back, and summarize each conversation."""
    codec = Codec(turns.sparkSession, tokenizer_file(TOKENIZER))
    formatted = chat_format.format_conversations(
        chat_format.text_messages(turns), codec
    )
    text = col("text")
    parsed = formatted.withColumns(
        {
            "turns": chat_format.parse_turns(text),
            "masked": chat_format.extract_loss_text(text, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["content"], lit(""))
    )
    segments = parsed.select(
        "conv_id",
        "segment",
        "whole",
        F.size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        col("masked").alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "n_tokens",
    )
    return chat_format.conversation_digests(segments)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Apply line-level fill-in-the-middle to every document, returning digests of the output and restored text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return fill_in_middle.transform(
        docs, unit="line", seed=7, percent=100, suffix_first_percent=50
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def manifest_audit(docs: DataFrame) -> DataFrame:
    """Build each document's inclusion proof in a ternary Merkle tree, and use it to verify the ``presented`` text."""
    metadata_cols = ["doc_id", "source", "lang", "n_chars"]
    digests = [
        merkle.leaf_digest([*metadata_cols, text_col])
        for text_col in ("text", "presented")
    ]
    leaves = docs.select("doc_id", "source", *digests).toDF(
        "doc_id", "source", "leaf", "presented"
    )
    proofs = merkle.with_proofs(leaves, arity=3).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(merkle.concat_sibling_digests(col("proof")), 256).alias("proof_sha256"),
        merkle.root_from_proof(col("presented"), col("proof")).alias("folded_root"),
    )
    return proofs.withColumn("verified", col("folded_root") == col("root"))

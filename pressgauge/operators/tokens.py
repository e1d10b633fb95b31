"""Token tables: one row per word or n-gram of a text, with the text's other columns repeated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pressgauge.functions.text import words
from pressgauge.operators.sizing import broadcast_if_small

# Lists with up to this many distinct words are inlined in the query plan as an IN predicate.
INLINE_WORDS = 20_000


def word_tokens(texts: DataFrame, text: str, *, keep_empty: bool = False) -> DataFrame:
    """Explode the ``text`` column into one row per word, replacing it with a 0-based ``pos`` and ``word``.

    With ``keep_empty``, a text without words keeps one row in which both are null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return texts.select("*", explode(words(text)).alias("pos", "word")).drop(text)


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the tokens whose ``word`` is in ``stop_words``."""
    return _join_on_word(tokens, stop_words, "left_anti")


def tag_words(
    tokens: DataFrame, lexicon: DataFrame, *, keep_unlisted: bool = False
) -> DataFrame:
    """Join tokens to the lexicon on ``word``, producing one row per matching lexicon entry."""
    return _join_on_word(tokens, lexicon, "left" if keep_unlisted else "inner")


def ngram_tokens(
    texts: DataFrame,
    text: str,
    stop_words: DataFrame,
    *,
    n: int = 2,
    keep_empty: bool = True,
) -> DataFrame:
    """Explode the ``text`` column into one row per n-gram, replacing it with a 0-based ``pos`` and ``ngram``.

    Stop words are removed first, so n-grams span the gaps they leave. With ``keep_empty``, a text that is too
    short keeps one row in which both columns are null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    # Explode each n-gram's last word and look up the others by index to stay within whole-stage codegen.
    last_words = explode(F.slice(text, n, size(text))).alias("pos", "ngram")
    prefix_words = (get(text, col("pos") + offset) for offset in range(n - 1))
    ngram = when(col("pos").isNotNull(), concat_ws(" ", *prefix_words, "ngram"))
    filtered = remove_stop_words_from_array(texts, words(text), stop_words, into=text)
    return filtered.select("*", last_words).withColumn("ngram", ngram).drop(text)


def remove_stop_words_from_array(
    texts: DataFrame, word_array: Column, stop_words: DataFrame, *, into: str
) -> DataFrame:
    """Remove stop words from ``word_array``, preserving order, and store the result in the column ``into``.

    A typical stop word list is inlined, avoiding a shuffle. Larger lists fall back to a join with the same result.
    """
    texts = texts.withColumn(into, word_array)
    predicates = build_inline_predicates(stop_words, lit(True))
    if predicates is None:
        return _remove_stop_words_by_join(texts, into, stop_words)
    return texts.withColumn(into, expr(f"filter(`{into}`, w -> NOT {predicates[0]})"))


def build_inline_predicates(
    word_list: DataFrame, *conditions: Column
) -> list[str] | None:
    """Build one SQL predicate per condition, testing whether ``w`` is the ``word`` of an entry that meets it.

    Returns None if the list has too many distinct entries to inline in the query plan.
    """
    entries = word_list.select(F.hex("word"), array(*conditions))
    rows = entries.limit(INLINE_WORDS + 1).collect()
    if len(rows) > INLINE_WORDS:
        rows = entries.distinct().limit(INLINE_WORDS + 1).collect()
    if len(rows) > INLINE_WORDS:
        return None
    # Parsing one SQL expression is much faster than building a literal Column per word.
    literal_sets = (
        {
            _to_sql_literal(hex_word)
            for hex_word, matches in rows
            if hex_word and matches[index]
        }
        for index in range(len(conditions))
    )
    return [
        f"w IN ({', '.join(sorted(literals))})" if literals else "false"
        for literals in literal_sets
    ]


def _to_sql_literal(hex_word: str) -> str:
    """Return a quoted SQL literal for an ASCII alphanumeric word, or a hex literal otherwise to avoid escaping."""
    word = bytes.fromhex(hex_word)
    return f"'{word.decode()}'" if word.isalnum() else f"string(X'{hex_word}')"


def count_occurrences(word_list: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``n_uses`` to each word list entry, counting the tokens that match its ``word``."""
    matched_tokens = tag_words(
        tokens.select("word"), word_list.select("word").distinct()
    )
    word_counts = matched_tokens.groupBy("word").agg(count("*").alias("n_uses"))
    return word_list.join(word_counts, "word", "left").fillna(0, "n_uses")


def _join_on_word(tokens: DataFrame, word_list: DataFrame, how: str) -> DataFrame:
    """Join on the word's hash, because Spark looks up numeric keys much faster than strings.

    The words themselves are still compared, using a range predicate to keep them out of the join key.
    """
    lookup = broadcast_if_small(word_list).withColumnRenamed("word", "_listed")
    word = col("word")
    lookup_word = col("_listed")
    return tokens.join(
        lookup,
        (xxhash64(word) == xxhash64(lookup_word))
        & word.between(lookup_word, lookup_word),
        how,
    ).drop(lookup_word)


def _remove_stop_words_by_join(
    texts: DataFrame, array_col: str, stop_words: DataFrame
) -> DataFrame:
    """Remove stop words with an anti join, deduplicating the word arrays first so each is processed only once."""
    keyed = texts.withColumn("_text_key", sha2(array_join(array_col, " "), 256))
    distinct_texts = keyed.select("_text_key", array_col).distinct()
    tokens = distinct_texts.select(
        "_text_key", posexplode(array_col).alias("pos", "word")
    )
    ordered_words = sort_array(collect_list(struct("pos", "word")))["word"]
    filtered = (
        remove_stop_words(tokens, stop_words)
        .groupBy("_text_key")
        .agg(ordered_words.alias("_kept"))
    )
    return (
        keyed.join(broadcast_if_small(filtered), "_text_key", "left")
        .withColumn(array_col, coalesce("_kept", F.slice(array_col, 1, 0)))
        .select(*texts.columns)
    )

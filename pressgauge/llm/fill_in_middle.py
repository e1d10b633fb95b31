"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill text (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix at two unit boundaries derived from a hash of its id, and the middle
is moved to the end. :class:`TextUnits` converts the boundaries to byte offsets; only those numbers are returned from
Python, and Spark extracts the substrings. No shuffle is needed, and task retries give the same result.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from pressgauge.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from pressgauge.llm.swar import UNIT_END_DETECTORS, TextUnits
from pressgauge.llm.tasks import iter_blocks, get_bytes_and_offsets, frees_memory
from pressgauge.session import distribute_package

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_CUT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)
# Sized so that a block's words and the intermediate values fit in the CPU cache.
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each segment. To keep parsing unambiguous, none may contain or overlap another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        nested = any(a in b for a, b in permutations(tokens, 2))
        if nested or any(
            b.startswith(a[start:])
            for a, b in product(tokens, tokens)
            for start in range(1, len(a))
        ):
            raise ValueError(f"the sentinels {tokens} could be mistaken for each other")


def transform(
    docs: DataFrame,
    unit: str = "line",
    seed: int = 0,
    percent: int = 50,
    suffix_first_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to about ``percent`` percent of the ``doc_id, text`` rows, adding or replacing the columns below.

    - ``n_units``: the text's length in ``unit``: ``character``, ``line`` including its line feed, or ``word``
      including trailing ASCII whitespace. Leading whitespace counts as a separate word.
    - ``form``: ``psm`` for prefix, suffix, middle; ``spm`` for suffix, prefix, middle; or ``plain``.
    - ``prefix_chars``, ``middle_chars``: segment lengths in code points, null if plain. Any segment may be empty.
    - ``output``: each segment preceded by its sentinel, or the plain text. :func:`restore` is the inverse.

    Randomness comes from the first four 32-bit words of the SHA-256 of ``seed:doc_id``: two pick the split points, one
    whether to apply FIM and one the form. Duplicate rows thus get identical results, and a null id hashes like an empty
    one. Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Long texts are not
    chunked or truncated, and empty input gives empty output.
    """
    if unit not in UNIT_END_DETECTORS or not (
        0 <= percent <= 100 and 0 <= suffix_first_percent <= 100
    ):
        raise ValueError(
            f"the unit must be one of {list(UNIT_END_DETECTORS)}, and percentages from 0 to 100"
        )
    distribute_package(docs.sparkSession)
    id_hash = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    rand_a, rand_b, rand_fim, rand_form = (
        conv(substring("lot", pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    )
    text = col("text")
    split = col("cut")
    form = col("form")
    ineligible = reduce(
        Column.__or__, map(text.contains, astuple(sentinels)), text == ""
    )
    selected_form = (
        when(ineligible | (rand_fim % 100 >= percent), PLAIN)
        .when(rand_form % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    rows = wrap_rows(docs, text=text_or_empty(), lot=id_hash)
    rows = rows.withColumns(
        {"cut": _compute_splits(text, rand_a, rand_b, unit), "form": selected_form}
    )

    data = text.cast("binary")
    start = split["prefix_bytes"].cast("int")
    length = split["middle_bytes"].cast("int")
    prefix, suffix, middle = (
        concat(lit(sentinel), substr(data, *span).cast("string"))
        for sentinel, span in zip(
            astuple(sentinels),
            [(lit(1), start), (start + length + 1,), (start + 1, length)],
        )
    )
    return unwrap_rows(
        rows,
        n_units=split["n_units"],
        form=form,
        prefix_chars=when(form != PLAIN, split["prefix_chars"]),
        middle_chars=when(form != PLAIN, split["middle_chars"]),
        output=when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text),
    )


def restore(output: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by :func:`transform`."""

    def text_after(sentinel: str) -> Column:
        return substring_index(output, sentinel, -1)

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        prefix = substring_index(text_after(sentinels.prefix), prefix_end, 1)
        return concat(
            prefix,
            text_after(sentinels.middle),
            substring_index(text_after(sentinels.suffix), suffix_end, 1),
        )

    return (
        when(form == PREFIX_FIRST, reassemble(sentinels.suffix, sentinels.middle))
        .when(form == SUFFIX_FIRST, reassemble(sentinels.middle, sentinels.prefix))
        .otherwise(output)
    )


def _compute_splits(text: Column, rand_a: Column, rand_b: Column, unit: str) -> Column:
    @frees_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(
                batch, get_bytes_and_offsets(batch.field("text"))[1], _BLOCK_BYTES
            ):
                yield _compute_block_splits(block, unit)

    udf_input = struct(
        text.cast("binary").alias("text"), rand_a.alias("first"), rand_b.alias("second")
    )
    return arrow_udf(
        process_batches, ", ".join(f"{name} long" for name in _CUT_FIELDS)
    )(udf_input)


def _compute_block_splits(block: pa.Array, unit: str) -> pa.Array:
    texts, *random_values = block.flatten()
    data, offsets = get_bytes_and_offsets(texts)
    units = TextUnits(data, offsets, unit)
    unit_offsets = units.rank(offsets)
    unit_counts = np.diff(unit_offsets)
    boundaries = np.sort(
        [values.to_numpy() % (unit_counts + 1) for values in random_values], axis=0
    )
    split_offsets = np.vstack(
        [offsets[:-1], units.select(unit_offsets[:-1] + boundaries)]
    )
    characters = units if unit == "character" else TextUnits(data, offsets, "character")
    lengths = [
        *np.diff(split_offsets, axis=0),
        *np.diff(characters.rank(split_offsets), axis=0),
    ]
    return pa.StructArray.from_arrays([unit_counts, *lengths], _CUT_FIELDS)

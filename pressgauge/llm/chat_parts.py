"""Typed message parts, and visitors that convert a part of any type to a column expression."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    format_string,
    greatest,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

TEXT = "text"
IMAGE = "image"
AUDIO = "audio"
DOCUMENT = "document"
ATTACHMENTS = (IMAGE, AUDIO, DOCUMENT)

# All part types share this schema. Fields that a type does not use are null.
_FIELDS = dict(
    type="string",
    text="string",
    uri="string",
    width="int",
    height="int",
    seconds="double",
    pages="int",
)
PART_SCHEMA = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _FIELDS.items())}>"
)


def text_part(text: Column) -> Column:
    """Build a text part."""
    return _build_part(type=lit(TEXT), text=text)


def image_part(uri: Column, width: Column, height: Column) -> Column:
    """Build an image part with its dimensions in pixels."""
    return _build_part(type=lit(IMAGE), uri=uri, width=width, height=height)


def audio_part(uri: Column, seconds: Column) -> Column:
    """Build an audio part with its duration in seconds."""
    return _build_part(type=lit(AUDIO), uri=uri, seconds=seconds)


def document_part(uri: Column, pages: Column) -> Column:
    """Build a document part with its page count."""
    return _build_part(type=lit(DOCUMENT), uri=uri, pages=pages)


def _build_part(**fields: Column) -> Column:
    return struct(
        *(
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in _FIELDS.items()
        )
    )


def resolve_part_type(part: Column) -> Column:
    """Return a part's type. Unknown types fall back to document if there is a URI, else text, so no part is lost."""
    declared = part["type"]
    return (
        when(declared.isin(TEXT, *ATTACHMENTS), declared)
        .when(part["uri"].isNull(), TEXT)
        .otherwise(DOCUMENT)
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that could open a control string ``<|...|>`` or precedes a backslash.

    A trailing ``<`` is also escaped, because the next part might start with ``|``. Null is treated as an empty string.
    """
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


class PartVisitor(ABC):
    """Base visitor for message parts. Builds a single conditional expression that dispatches on the part type."""

    def visit(self, part: Column) -> Column:
        """Return the result of the ``visit_*`` method matching the type of ``part``."""
        kind = resolve_part_type(part)
        return (
            when(kind == TEXT, self.visit_text(part["text"]))
            .when(kind == IMAGE, self.visit_image(part["width"], part["height"]))
            .when(kind == AUDIO, self.visit_audio(part["seconds"]))
            .otherwise(self.visit_document(part["pages"]))
        )

    @abstractmethod
    def visit_text(self, text: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, width: Column, height: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, seconds: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, pages: Column) -> Column: ...


class Flattener(PartVisitor):
    """Renders text parts as escaped text and attachments as placeholders such as ``<|image_2|>``.

    ``ordinals`` maps each attachment type to its running count, up to and including the visited part.
    """

    def __init__(self, ordinals: Mapping[str, Column]):
        self._ordinals = ordinals

    def visit_text(self, text: Column) -> Column:
        return escape(text)

    def visit_image(self, width: Column, height: Column) -> Column:
        return self._placeholder(IMAGE)

    def visit_audio(self, seconds: Column) -> Column:
        return self._placeholder(AUDIO)

    def visit_document(self, pages: Column) -> Column:
        return self._placeholder(DOCUMENT)

    def _placeholder(self, kind: str) -> Column:
        return format_string(f"<|{kind}_%d|>", self._ordinals[kind])


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the tokens that a model's encoders expand an attachment to. Text parts count as 0.

    An image is downscaled to fit ``longest_side`` and takes one token per square patch. Unknown dimensions default to
    the maximum size. A duration or page count that is null, non-positive or implausibly large defaults to 1.
    """

    patch_pixels: int = 28
    longest_side: int = 896
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit_text(self, text: Column) -> Column:
        return lit(0).cast("long")

    def visit_image(self, width: Column, height: Column) -> Column:
        sides = [
            when((width > 0) & (height > 0), side).otherwise(self.longest_side)
            for side in (width, height)
        ]
        max_side = greatest(*sides, lit(self.longest_side)).cast("long")
        cols, rows = (
            ceil(side.cast("long") * self.longest_side / (max_side * self.patch_pixels))
            for side in sides
        )
        return cols * rows

    def visit_audio(self, seconds: Column) -> Column:
        return ceil(_valid_amount_or_one(seconds) * self.tokens_per_second)

    def visit_document(self, pages: Column) -> Column:
        return _valid_amount_or_one(pages).cast("long") * self.tokens_per_page


def _valid_amount_or_one(amount: Column) -> Column:
    return when((amount > 0) & (amount < 10**9), amount).otherwise(1)

"""Typed content parts of a chat turn, and their DataFrame schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct

_PART_FIELDS = "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int"

# Full schema of a ``parts`` column. Unused fields may be omitted, and documents may be nested more deeply.
PARTS_TYPE = f"array<struct<{_PART_FIELDS}, parts: array<struct<{_PART_FIELDS}>>>>"


class PartVisitor(Protocol):
    """Visitor interface with one method per part type."""

    def visit_text(self, part: Text) -> None: ...

    def visit_image(self, part: Image) -> None: ...

    def visit_audio(self, part: Audio) -> None: ...

    def visit_document(self, part: Document) -> None: ...


@dataclass(frozen=True)
class Text:
    """Plain text."""

    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image with optional dimensions in pixels."""

    uri: str | None
    width: int | None = None
    height: int | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio clip with an optional duration."""

    uri: str | None
    seconds: float | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A file rendered as ``pages`` page images, followed by the ``parts`` extracted from it."""

    uri: str | None
    pages: int | None = None
    parts: tuple[Part, ...] = ()

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def text_parts(text: Column) -> Column:
    """Build the ``parts`` column for a text-only turn."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def parse_parts(raw_parts: list[dict[str, Any] | None] | None) -> tuple[Part, ...]:
    """Deserialize a ``parts`` value. Null parts are skipped, and null text is treated as empty.

    A part of unknown type is parsed as a document if it has a ``uri``, and as text otherwise.
    """
    return tuple(
        _parse_part(fields) for fields in raw_parts or () if fields is not None
    )


def _parse_part(fields: dict[str, Any]) -> Part:
    part_type = fields.get("type")
    uri = fields.get("uri")
    text = Text(fields.get("text") or "")
    if part_type == "image":
        return Image(uri, fields.get("width"), fields.get("height"))
    if part_type == "audio":
        return Audio(uri, fields.get("seconds"))
    if part_type == "document" or (part_type != "text" and uri is not None):
        inline_text = (text,) if text.text else ()
        return Document(
            uri, fields.get("pages"), inline_text + parse_parts(fields.get("parts"))
        )
    return text

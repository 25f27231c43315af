"""A chat template that renders turns with delimiters and attachment placeholders, and a parser for its output.

A turn is rendered as ``<|turn|>role<|content|>...<|end|>`` followed by a newline. Text and roles are escaped by
doubling backslashes and inserting a backslash after the first character of each control string. This prevents
delimiter injection and is fully reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from brookmill.llm.chat_parts import Audio, Document, Image, Part, Text

# This template's delimiter prefix, followed by strings that common tokenizers treat as special tokens.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TURN = "<|turn|>"
_CONTENT = "<|content|>"
_END = "<|end|>\n"
_DOCUMENT_END = "<|/document|>"

_UNSAFE_RE = re.compile(
    "|".join(
        [r"\\", *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in CONTROL_STRINGS)]
    )
)
_ESCAPED_RE = re.compile(r"\\(.)", re.DOTALL)
_PLACEHOLDER_RE = re.compile(r"<\|[^|]*\|>")


def escape(text: str) -> str:
    """Escape backslashes and control strings in ``text``."""
    return _UNSAFE_RE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _ESCAPED_RE.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in formatted output, with placeholders removed."""
    for turn in formatted.split(_END)[:-1]:
        role, _, content = turn.removeprefix(_TURN).partition(_CONTENT)
        yield unescape(role), unescape(_PLACEHOLDER_RE.sub("", content))


@dataclass(frozen=True)
class ChatTemplate:
    """Configures which roles contribute to the training loss and how many tokens each attachment expands to.

    Images use one token per square patch. Audio and documents use a fixed number per second or page. Missing or
    non-positive sizes fall back to the defaults, and a missing page count defaults to one.
    """

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    default_image_pixels: int = 448
    audio_tokens_per_second: float = 25.0
    default_audio_seconds: float = 30.0
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    """The attachment referenced by the placeholder at ``start:end``, and the number of tokens it expands to."""

    kind: str
    uri: str | None
    start: int
    end: int
    tokens: int


class Flattener:
    """Visitor that renders turns as one string, recording ``attachments`` and ``loss_spans`` by code point offset."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._written: list[str] = []
        self._unwritten: list[str] = []
        self._under_loss = False
        self.length = 0
        self.turns = 0
        self.attachments: list[Attachment] = []
        self.loss_spans: list[tuple[int, int]] = []

    @property
    def text(self) -> str:
        """The rendered text of all turns added so far."""
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append one turn."""
        self._mark(f"{_TURN}{escape(role)}{_CONTENT}")
        self._visit_all(parts, role in self._template.loss_roles, closing=_END)
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string could span a part boundary.
        self._unwritten.append(part.text)

    def visit_image(self, part: Image) -> None:
        dims = (
            _size_or_default(dim, self._template.default_image_pixels)
            for dim in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            math.prod(math.ceil(dim / self._template.patch_pixels) for dim in dims),
        )

    def visit_audio(self, part: Audio) -> None:
        seconds = _size_or_default(part.seconds, self._template.default_audio_seconds)
        self._attach(
            "audio",
            part.uri,
            math.ceil(seconds * self._template.audio_tokens_per_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _size_or_default(part.pages, 1) * self._template.tokens_per_page,
        )
        self._visit_all(
            part.parts, under_loss=False, closing=_DOCUMENT_END
        )  # Mask loss: not authored by the sender.

    def _visit_all(self, parts: Iterable[Part], under_loss: bool, closing: str) -> None:
        prev_under_loss, self._under_loss = self._under_loss, under_loss
        for part in parts:
            part.accept(self)
        self._mark(closing)
        self._under_loss = prev_under_loss

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        placeholder = f"<|{kind}_{len(self.attachments) + 1}|>"
        self._mark(placeholder)
        self.attachments.append(
            Attachment(kind, uri, self.length - len(placeholder), self.length, n_tokens)
        )

    def _mark(self, marker: str) -> None:
        """Escape and flush the buffered text, then append ``marker``."""
        text = escape("".join(self._unwritten))
        if text and self._under_loss:
            self.loss_spans.append((self.length, self.length + len(text)))
        self._unwritten.clear()
        self._written += (text, marker)
        self.length += len(text) + len(marker)


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 1 << 31 else default

"""The chat template: typed content parts, a visitor that flattens them, and a parser for the result.

A turn is ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and a newline. An attachment is
rendered as the placeholder ``<|image|>``, ``<|audio|>`` or ``<|document|>``. Text is escaped by adding a
backslash wherever ``<`` is followed by zero or more backslashes and ``|``, so it cannot contain a special token.
"""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Escape anything in ``text`` that could be parsed as a special token."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and unescaped content of each turn. Attachments remain as placeholders."""
    return [
        (unquote(role), unescape(content))
        for role, content in TURN_PATTERN.findall(formatted)
    ]


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def typed_part(fields: dict) -> Part:
    """Convert a struct to a typed part. An unknown type becomes a document if it has a ``uri``, otherwise text."""
    kind, uri = fields.get("type"), fields.get("uri")
    if kind == "image":
        return Image(uri, fields.get("width"), fields.get("height"))
    if kind == "audio":
        return Audio(uri, fields.get("seconds"))
    if kind == "document" or (kind != "text" and uri is not None):
        return Document(uri, fields.get("pages"))
    return Text(fields.get("text") or "")


@dataclass(frozen=True)
class ChatTemplate:
    """The role to compute loss on, and how many tokens the model's encoders substitute for a placeholder."""

    learned_role: str = "assistant"
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    tokens_if_size_unknown: int = 256


def _are_valid_sizes(*sizes: float | None) -> bool:
    return all(size is not None and 0 < size < 2**31 for size in sizes)


@dataclass
class Flattener:
    """A visitor that accumulates the text, loss mask and attachments of consecutive turns."""

    template: ChatTemplate
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    turns: list[int | None] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _waiting_text: list[str] = field(default_factory=list)
    _is_learned: bool = False

    def add_turn(self, turn: int | None, role: str, parts: Iterable[Part]) -> None:
        self.turns.append(turn)
        self._is_learned = role == self.template.learned_role
        self._write(f"{TURN_START}{quote(role)}\n")
        for part in parts:
            part.accept(self)
        self._write_waiting_text()
        self._write(TURN_END)

    def visit_text(self, part: Text) -> None:
        """Buffer adjacent text parts to escape them together, since a special token could span them."""
        self._waiting_text.append(part.text)

    def visit_image(self, part: Image) -> None:
        dims = (part.width, part.height)
        patch_size = self.template.patch_pixels
        self._attach(
            "image",
            part.uri,
            (
                math.prod(math.ceil(n / patch_size) for n in dims)
                if _are_valid_sizes(*dims)
                else None
            ),
        )

    def visit_audio(self, part: Audio) -> None:
        rate = self.template.tokens_per_second
        self._attach(
            "audio",
            part.uri,
            (
                math.ceil(float(part.seconds) * rate)
                if _are_valid_sizes(part.seconds)
                else None
            ),
        )

    def visit_document(self, part: Document) -> None:
        rate = self.template.tokens_per_page
        self._attach(
            "document",
            part.uri,
            math.ceil(part.pages) * rate if _are_valid_sizes(part.pages) else None,
        )

    def _attach(self, kind: str, uri: str | None, num_tokens: int | None) -> None:
        self._write_waiting_text()
        num_tokens = (
            self.template.tokens_if_size_unknown if num_tokens is None else num_tokens
        )
        self.attachments.append(
            dict(
                kind=kind,
                uri=uri,
                turn=self.turns[-1],
                start=self.length,
                tokens=num_tokens,
            )
        )
        self._write(f"<|{kind}|>")

    def _write_waiting_text(self) -> None:
        text = escape("".join(self._waiting_text))
        self._waiting_text.clear()
        if text and self._is_learned:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self._write(text)

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

r"""Chat template formatting for multimodal conversations (text, images, audio and documents) in pure Spark SQL.

A turn is rendered as ``<turn><role>user</role>Look: <image/></turn>`` plus a newline. Texts and roles are escaped by
inserting a backslash after each ``<`` that could start a template tag or is already followed by a backslash. This
prevents tag injection, and replacing ``<\`` with ``<`` restores the original content. Other markup is left unchanged.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugebook.functions.quoting import literal
from gaugebook.operators.grouping import aggregate, once

ATTACHMENT_TYPES = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SECTION = 256

_TAGS = "|".join(("turn", "role", *ATTACHMENT_TYPES))
# Also match a "<" that starts a partial tag at the end of the text, because the next part might complete it.
_UNSAFE_TAG_PATTERN = rf"<(?=\\|/?(?:{_TAGS})|/?[a-z]*+\z)"
_ESCAPED = "<\\"


def escape(text: str) -> str:
    """Return a SQL expression that escapes all template tags in ``text``. Null is treated as empty."""
    return f"regexp_replace(coalesce({text}, ''), {literal(_UNSAFE_TAG_PATTERN)}, {literal(_ESCAPED + _ESCAPED[-1])})"


def unescape(text: str) -> str:
    """Return a SQL expression that reverses ``escape``. Also works on concatenated escaped texts."""
    return f"replace({text}, {literal(_ESCAPED)}, '<')"


class PartVisitor(ABC):
    """Builds a SQL expression over a content part, with one method per type. Unknown types are treated as text."""

    def visit(self, part: str) -> str:
        """Return a CASE expression that dispatches on the part's type."""
        cases = (
            f"WHEN '{kind}' THEN {getattr(self, kind)(part)}"
            for kind in ATTACHMENT_TYPES
        )
        return f"CASE {part}.type {' '.join(cases)} ELSE {self.text(part)} END"

    @abstractmethod
    def text(self, part: str) -> str: ...

    @abstractmethod
    def image(self, part: str) -> str: ...

    @abstractmethod
    def audio(self, part: str) -> str: ...

    @abstractmethod
    def document(self, part: str) -> str: ...


class RenderVisitor(PartVisitor):
    """Renders a part as escaped text or as a placeholder tag."""

    def text(self, part: str) -> str:
        return escape(f"{part}.text")

    def image(self, part: str) -> str:
        return "'<image/>'"

    def audio(self, part: str) -> str:
        return "'<audio/>'"

    def document(self, part: str) -> str:
        return "'<document/>'"


@dataclass(frozen=True)
class TokenCountVisitor(PartVisitor):
    """Counts the model tokens a placeholder expands to. A missing size defaults to one patch, token or page."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: str) -> str:
        return "0L"

    def image(self, part: str) -> str:
        return " * ".join(
            f"greatest(1, ceil({part}.{dim} / {self.patch_pixels:d}))"
            for dim in ("width", "height")
        )

    def audio(self, part: str) -> str:
        return f"greatest(1, try_cast(ceil({part}.seconds * {self.tokens_per_second:d}) AS int))"

    def document(self, part: str) -> str:
        return f"greatest(1L, {part}.pages) * {self.tokens_per_page:d}"


def wrap_text_as_parts(messages: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into messages with a single text part."""
    values = dict.fromkeys(PART_FIELDS, "NULL") | {"type": "'text'", "text": "text"}
    fields = ", ".join(
        f"cast({values[name]} AS {data_type}) AS {name}"
        for name, data_type in PART_FIELDS.items()
    )
    return messages.selectExpr(
        "conv_id", "turn", "role", f"array(struct({fields})) AS parts"
    )


def format_conversations(
    messages: DataFrame,
    token_counter: TokenCountVisitor = TokenCountVisitor(),
    trained_role: str = "assistant",
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format messages with columns ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_FIELDS`` structs).

    Returns one row per ``conv_id`` and ``section``, a range of ``turns_per_section`` turn numbers, so that long
    conversations are distributed across tasks. Concatenating the sections in order, nulls last, gives the full
    conversation. Each row contains:

    - ``n_turns`` and the formatted ``text``;
    - ``loss_spans``, the ``start`` and ``stop`` code point offsets of each text part from ``trained_role``;
    - ``attachments``, the ``type``, ``uri``, ``start`` and ``n_tokens`` of each placeholder, in order;
    - ``attachment_tokens``, the total token count of the attachments.

    Null roles, texts and parts are treated as empty. Null turn numbers sort last, and rows with a null id form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and content. Other columns are ignored.
    """
    is_text = f"{token_counter.visit('part')} = 0"
    content = _segment_expr(
        RenderVisitor().visit("part"),
        trained=f"role <=> {literal(trained_role)} AND {is_text}",
        kind="part.type",
        uri="part.uri",
        n_tokens=token_counter.visit("part"),
    )
    prefix = _segment_expr(f"'<turn><role>' || {escape('role')} || '</role>'")
    suffix = _segment_expr(r"'</turn>\n'")
    turns = messages.selectExpr(
        "conv_id",
        "turn",
        f"bigint(turn) div {turns_per_section:d} AS section",
        f"concat(array({prefix}), coalesce(transform(parts, part -> {content}), array()), array({suffix})) AS pieces",
    )
    sorted_segments = (
        "flatten(sort_array(collect_list(struct(turn IS NULL, turn, pieces))).pieces)"
    )
    offsets = "aggregate(pieces, array(0L), (found, p) -> array_append(found, element_at(found, -1) + length(p.text)))"
    segments_with_offsets = (
        f"zip_with(pieces, {offsets}, (p, start) -> struct(p, start))"
    )
    sections = aggregate(
        turns, ["conv_id", "section"], n_turns="count(*)", pieces=sorted_segments
    )
    return sections.selectExpr(
        "conv_id", "section", "n_turns", once(segments_with_offsets, "placed")
    ).selectExpr(
        "* EXCEPT (placed)",
        "array_join(placed.p.text, '') AS text",
        """transform(
            filter(placed, x -> x.p.trained), x -> struct(x.start, x.start + length(x.p.text) AS stop)
        ) AS loss_spans""",
        """transform(
            filter(placed, x -> x.p.n_tokens > 0), x -> struct(x.p.type, x.p.uri, x.start, x.p.n_tokens)
        ) AS attachments""",
        "aggregate(placed, 0L, (total, x) -> total + coalesce(x.p.n_tokens, 0)) AS attachment_tokens",
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted rows, adding ``turns`` (structs of ``role`` and ``text``) and ``loss_text``, both unescaped."""
    bodies = r"regexp_extract_all(text, '(?s)<turn><role>(.*?)</turn>\n')"
    role, content = (
        unescape(f"substring_index(body, '</role>', {side})") for side in (1, -1)
    )
    span_text = unescape(
        "substring(text, int(span.start) + 1, int(span.stop - span.start))"
    )
    return formatted.selectExpr(
        "*",
        f"transform({bodies}, body -> struct({role} AS role, {content} AS text)) AS turns",
        f"array_join(transform(loss_spans, span -> {span_text}), '') AS loss_text",
    )


def _segment_expr(
    text: str,
    trained: str = "false",
    kind: str = "NULL",
    uri: str = "NULL",
    n_tokens: str = "0",
) -> str:
    """Return a struct expression holding a segment of the formatted text and its metadata."""
    metadata_fields = (
        f"string({kind}) AS type, string({uri}) AS uri, bigint({n_tokens}) AS n_tokens"
    )
    return f"struct({text} AS text, {trained} AS trained, {metadata_fields})"

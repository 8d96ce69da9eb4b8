"""Chat formatting of typed content parts, using only native Spark expressions.

A turn is rendered as ``<|turn|>role<|says|>content<|end|>``. Text parts are inlined, and each
image, audio clip or document produces a placeholder such as ``<|image|>`` and an attachment record.
``<`` and ``[`` are escaped so that text cannot inject markers of this or another chat template.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.errors import require_positive

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Characters and their escapes, in the order in which they are replaced.
_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;")]


@dataclass(frozen=True)
class PartVisitor:
    """Converts a typed part to a piece: a ``(text, kind, uri, tokens)`` struct with its rendered
    text and attachment token count. Override a ``visit_`` method to support another model.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. An unknown or null type is treated as a document if the
        part has a ``uri``, and as text otherwise."""
        kind = F.lower(part["type"])
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(
                (kind == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render the escaped text, treating null as an empty string."""
        return _make_piece(escape(part["text"]), "text", F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per full or partial square patch."""
        n_cols, n_rows = (
            _ceil_at_least_one(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting a fixed number of tokens per second."""
        return self.placeholder(
            "audio", part, _ceil_at_least_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return self.placeholder(
            "document", part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        """Build the placeholder piece for an attachment."""
        return _make_piece(F.lit(f"<|{kind}|>"), kind, part["uri"], tokens)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    parts: str | None = None,
    turns_per_segment: int = 256,
) -> DataFrame:
    """Apply the chat template to ``turns (conv_id, turn, role, text)``.

    If set, ``parts`` names an array column of typed parts to use instead of ``text``. A part is a
    struct with any of the ``PART_FIELDS``.

    The result has one row per ``conv_id`` and ``segment`` of ``turns_per_segment`` turn numbers, so
    that very long conversations are spread across tasks. Concatenating the segments in order gives
    the full conversation. Each row also has:

    - ``text`` and ``n_turns``;
    - ``loss_spans``: ``(start, stop)`` in code points for each assistant text part;
    - ``attachments``: ``(start, turn, kind, uri, tokens)`` per placeholder, in order;
    - ``attachment_tokens``: the total token count of the attachments.

    Null roles, texts and parts are treated as empty, and a missing or invalid size counts as one
    unit. Null turn numbers come last, in a null segment. Tied turns are ordered by role and
    content, duplicate rows are preserved, and rows with a null ``conv_id`` form one conversation.
    """
    require_positive(turns_per_segment=turns_per_segment)
    rendered = turns.select(
        "conv_id",
        "turn",
        F.expr(f"turn div {turns_per_segment} AS segment"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        _typed_parts(turns, parts).alias("parts"),
    ).withColumns(
        {
            "head": F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)),
            "pieces": F.transform("parts", visitor.visit),
        }
    )
    preceding_turns = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("turn", "role", "pieces")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    text = F.concat("head", F.array_join("pieces.text", ""), F.lit(END))
    starts_sql = """aggregate(pieces, array(start + length(head)),
        (ends, piece) -> array_append(ends, element_at(ends, -1) + length(piece.text)))"""
    spans_sql = """transform(pieces, (piece, i) -> struct(starts[i] AS start,
        starts[i + 1] AS stop, turn, role, piece.kind, piece.uri, piece.tokens))"""
    segments = (
        rendered.withColumn(
            "start", F.coalesce(F.sum(F.length(text)).over(preceding_turns), F.lit(0))
        )
        .withColumns({"text": text, "starts": F.expr(starts_sql)})
        .withColumn("placed", F.expr(spans_sql))
        .groupBy("conv_id", "segment")
        .agg(F.expr("sort_array(collect_list(struct(start, text, placed))) AS turns"))
        .withColumn("placed", F.expr("flatten(turns.placed)"))
    )
    return segments.selectExpr(
        "conv_id",
        "segment",
        "array_join(turns.text, '') AS text",
        "bigint(size(turns)) AS n_turns",
        """transform(filter(placed, p -> p.kind = 'text' AND p.role = 'assistant'),
            p -> struct(p.start, p.stop)) AS loss_spans""",
        """transform(filter(placed, p -> p.kind != 'text'),
            p -> struct(p.start, p.turn, p.kind, p.uri, p.tokens)) AS attachments""",
        "aggregate(placed, 0L, (total, p) -> total + p.tokens) AS attachment_tokens",
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into one unescaped ``(role, text)`` per turn, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, SAYS, 1), F.lit(len(TURN) + 1))
        content = F.substring_index(turn, SAYS, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, rf"\Q{END}\E"), ""), parse_turn)


def masked_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask ``spans``, concatenated and unescaped."""
    covered = F.transform(
        spans, lambda s: F.substr(text, s["start"] + 1, s["stop"] - s["start"])
    )
    return unescape(F.array_join(covered, ""))


def escape(text: Column) -> Column:
    """Escape text for use between template markers. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _typed_parts(turns: DataFrame, parts: str | None) -> Column:
    """Cast each turn's parts to the ``PART_FIELDS`` schema, filling missing fields with null."""

    def make_part(**values: Column) -> Column:
        fields = PART_FIELDS.items()
        return F.struct(
            *(values.get(name, F.lit(None)).cast(t).alias(name) for name, t in fields)
        )

    if parts is None:
        return F.array(make_part(type=F.lit("text"), text=F.col("text")))
    names = turns.schema[parts].dataType.elementType.names
    return F.transform(
        F.coalesce(parts, F.array()), lambda p: make_part(**{n: p[n] for n in names})
    )


def _make_piece(text: Column, kind: str, uri: Column, tokens: Column) -> Column:
    return F.struct(
        text.alias("text"),
        F.lit(kind).alias("kind"),
        uri.cast("string").alias("uri"),
        tokens.cast("bigint").alias("tokens"),
    )


def _ceil_at_least_one(value: Column) -> Column:
    """Round up to an integer, with a minimum of one."""
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("bigint")

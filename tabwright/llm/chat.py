"""Chat formatting from typed content parts, using only built-in DataFrame functions.

A turn's content is a list of parts: text, images, audio and documents. A visitor converts each
part to text or a numbered placeholder, and each conversation is rendered as one string such as::

    <|im_start|>user
    What is this?
    <|image_1|><|im_end|>
    <|im_start|>assistant
    A kestrel.<|im_end|>

Every special token starts with ``<|``. In text content, a backslash is inserted between those two
characters. This escaping is reversible and prevents text from injecting a turn or placeholder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.columns import bind_once, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_EXAMPLE_KEY_COLS = ("conv_id", "segment")


def escape(text: Column) -> Column:
    """Insert a backslash into each ``<|``, including sequences that already look escaped."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given kind. Omitted ``PART_FIELDS`` are null."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a content part has no fields {sorted(unknown)}")
    values = {**dict.fromkeys(PART_FIELDS, F.lit(None)), **fields, "type": F.lit(kind)}
    return F.struct(
        *[values[name].cast(type_).alias(name) for name, type_ in PART_FIELDS.items()]
    )


@dataclass(frozen=True)
class PartVisitor:
    """Flattens each kind of content part and computes its token count.

    The rates describe the model's encoders; subclass to use other rules. Text token counts are
    estimated from the byte length. Missing or negative sizes are clamped to the minimum.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return the part's ``kind``, ``text``, ``uri`` and ``tokens``. A null type means text."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_other(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Escape a text part and keep it inline."""
        text = escape(F.coalesce(part["text"], F.lit("")))
        num_tokens = F.ceil(F.octet_length(text) / self.bytes_per_token)
        return self._flat("text", text, F.lit(None), num_tokens)

    def visit_image(self, part: Column) -> Column:
        """Flatten an image part, counting one token per square patch."""
        patch_cols, patch_rows = (
            F.greatest(F.ceil(part[dimension] / self.patch_pixels), F.lit(1))
            for dimension in ("width", "height")
        )
        return self.attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Flatten an audio part, counting tokens by duration."""
        return self.attachment(
            "audio", part, F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Flatten a document part, counting tokens by page count."""
        num_pages = F.greatest(part["pages"].cast("long"), F.lit(1))
        return self.attachment("document", part, num_pages * self.tokens_per_page)

    def visit_other(self, part: Column) -> Column:
        """Treat an unknown part type as a one-token ``file`` so that its URI is preserved."""
        return self.attachment("file", part, F.lit(1))

    def attachment(self, kind: str, part: Column, num_tokens: Column) -> Column:
        """Build the flattened struct for a part that is rendered as a placeholder."""
        return self._flat(
            kind, F.lit(None), part["uri"], F.greatest(num_tokens, F.lit(1))
        )

    @staticmethod
    def _flat(kind: str, text: Column, uri: Column, num_tokens: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            text.cast("string").alias("text"),
            uri.cast("string").alias("uri"),
            num_tokens.cast("long").alias("tokens"),
        )


def _explode_parts_with_offsets(turns_df: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Return one row per part, with its rendered ``piece`` and the offsets of its ``body``."""
    conv_window = Window.partitionBy(*_EXAMPLE_KEY_COLS)
    turn_window = conv_window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
    part_window = conv_window.orderBy("place", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    kind_window = Window.partitionBy(*_EXAMPLE_KEY_COLS, "kind").orderBy(
        "place", "index"
    )
    placeholder = F.concat(F.lit("<|"), "kind", F.lit("_"), "number", F.lit("|>"))
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))

    def body_offset(piece_length: Column, prefix_length: Column) -> Column:
        return F.sum(piece_length).over(part_window) - piece_length + prefix_length

    return (
        turns_df.withColumn("place", F.row_number().over(turn_window) - 1)
        .withColumn("last", F.greatest(F.array_size("parts") - 1, F.lit(0)))
        .select("*", F.posexplode_outer("parts").alias("index", "part"))
        .withColumn("flat", visitor.visit(F.col("part")))
        .select(*_EXAMPLE_KEY_COLS, "place", "role", "last", "index", "flat.*")
        .fillna(0, "index")
        .withColumn("number", F.row_number().over(kind_window))
        .withColumn("body", F.coalesce("text", placeholder))
        .withColumn("lead", F.when(F.col("index") == 0, header).otherwise("\n"))
        .withColumn(
            "tail", F.when(F.col("index") == F.col("last"), TURN_END).otherwise("")
        )
        .withColumn("piece", F.concat("lead", "body", "tail"))
        .withColumns(
            {
                "start": body_offset(F.length("piece"), F.length("lead")),
                "byte_start": body_offset(
                    F.octet_length("piece"), F.octet_length("lead")
                ),
            }
        )
    )


def format_conversations(
    turns_df: DataFrame,
    *,
    content_col: str = "text",
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and content into one row per conversation.

    The content is a string or an array of ``content_part`` structs, which are joined by newlines.
    Returns ``conv_id``, ``segment``, ``formatted``, ``loss_spans``, ``attachments`` and
    ``content_tokens``. The loss spans cover exactly the text parts of ``trained_role``, in both
    code points and bytes. Attachments are listed in order, each with its placeholder, kind, URI,
    turn, start offset and expanded token count.

    Each formatted text is a single value built by a single task. If conversation length is
    unbounded, set ``segment_turns``: each range of that many turn numbers then becomes a
    ``segment`` with its own row, task and placeholder numbering. Otherwise ``segment`` is 0.

    Null roles, texts and parts are treated as empty, and null ids form one conversation. Null turns
    sort last, ties are broken by role and content, and duplicate rows are kept as repeated turns.
    Nothing is truncated. Other columns are ignored, and empty input gives an empty result.
    """
    parts = F.col(content_col)
    if not turns_df.select(parts).dtypes[0][1].startswith("array"):
        parts = F.array(content_part("text", text=text_or_empty(content_col)))
    segment = F.expr(f"turn div {segment_turns:d}" if segment_turns else "0L").alias(
        "segment"
    )
    turn_cols = text_or_empty("role").alias("role"), parts.alias("parts")
    parts_df = _explode_parts_with_offsets(
        turns_df.select("conv_id", segment, "turn", *turn_cols), visitor
    )

    def collect_ordered(value: Column, condition: Column) -> Column:
        keyed = F.when(condition, F.struct("place", "index", value.alias("value")))
        return F.sort_array(F.collect_list(keyed))["value"]

    is_text = F.col("text").isNotNull()
    span = F.struct(
        "start",
        F.length("body").alias("length"),
        "byte_start",
        F.octet_length("body").alias("byte_length"),
    )
    placeholder = F.col("body").alias("placeholder")
    turn = F.col("place").alias("turn")
    attachment = F.struct(placeholder, "kind", "uri", turn, "start", "tokens")
    return parts_df.groupBy(*_EXAMPLE_KEY_COLS).agg(
        F.concat_ws("", collect_ordered(F.col("piece"), F.lit(True))).alias(
            "formatted"
        ),
        collect_ordered(span, is_text & (F.col("role") == trained_role)).alias(
            "loss_spans"
        ),
        collect_ordered(attachment, ~is_text).alias("attachments"),
        F.try_sum("tokens").alias("content_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and unescaped ``text`` structs."""
    pattern = F.lit(rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E")
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, 1),
        F.regexp_extract_all(formatted, pattern, 2),
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each loss span."""

    def extract_span(encoded: Column, span: Column) -> Column:
        start = (span["byte_start"] + 1).cast("int")
        return unescape(F.substring(encoded, start, span["byte_length"]).cast("string"))

    return bind_once(
        formatted.cast("binary"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )


def compute_round_trip_digests(conversations_df: DataFrame) -> DataFrame:
    """Compute checksums of ``format_conversations`` output using only its text and loss mask.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the loss span texts, concatenated with no separator.
    """
    turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_text = F.concat_ws(
        "", extract_loss_span_texts(F.col("formatted"), F.col("loss_spans"))
    )
    parsed_df = conversations_df.withColumns(
        {"turns": parse_turns(F.col("formatted")), "loss": loss_text}
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

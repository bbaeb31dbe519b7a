r"""Render conversations of typed content parts as training text, using only built-in Spark functions.

Each turn is formatted as `<|im_start|>ROLE<|im_sep|>CONTENT<|im_end|>`. Text parts are rendered inline, and attachments
as placeholders such as `<|image|>`. To prevent special token injection, a backslash is inserted after each `<` that
is followed by `|`, a backslash or the end of the string. Replacing `<\` with `<` reverses the escaping.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "reference": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Indexing into UTF-8 requires a scan from the start, so spans are looked up in chunks of this many code points.
_TEXT_CHUNK_SIZE = 512

# Maps each attachment type to a function that computes how many tokens its placeholder expands to.
Visitor = Mapping[str, Callable[[Column], Column]]


def make_token_count_visitor(
    patch_pixels: int = 28, tokens_per_second: int = 25, tokens_per_page: int = 256
) -> Visitor:
    """Build a visitor that derives token counts from image patches, audio duration and document pages."""
    return {
        "image": lambda part: ceil(part.width / patch_pixels)
        * ceil(part.height / patch_pixels),
        "audio": lambda part: ceil(part.seconds * tokens_per_second),
        "document": lambda part: part.pages.cast("long") * tokens_per_page,
    }


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields default to NULL."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def format_conversations(
    messages: DataFrame,
    visitor: Visitor | None = None,
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Render messages (`conv_id`, `turn`, `role` and a `parts` array) as one row per conversation.

    Returns `conv_id`, `segment`, `n_turns`, the `formatted` text, `loss_spans` covering the content of `trained_role`,
    ordered `attachments` (each with a type, reference, `start` and `n_tokens`) and their total `attachment_tokens`.
    Offsets are zero-based and measured in code points. For logs with unbounded conversations, set
    `turns_per_segment` to split them by turn number into independently rendered rows.

    A NULL role, text, part or parts array is treated as empty. Part types missing from the visitor render as text.
    Attachments of unknown size count as one token. Rows with a NULL `conv_id` form one conversation. Messages are not
    deduplicated. NULL turns sort last, and ties are broken by role and content. Other columns are ignored.
    """
    visitor = make_token_count_visitor() if visitor is None else visitor
    segment = (
        floor(col("turn") / turns_per_segment)
        if turns_per_segment
        else lit(0).cast("long")
    )
    rendered_df = messages.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(
            coalesce("parts", array()), lambda part: _render_part(part, visitor)
        ).alias("parts"),
    )
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "parts"
    )
    turns_df = (
        rendered_df.withColumn("content", array_join("parts.shown", ""))
        .withColumn("text", concat(header, "content", lit(TURN_END)))
        .withColumn(
            "end",
            F.sum(length("text")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("start", col("end") - len(TURN_END) - length("content"))
    )
    turn = struct(
        "end",
        "text",
        when(
            col("role") == trained_role,
            struct("start", length("content").alias("length")),
        ).alias("loss"),
        _locate_attachments(col("parts"), col("start")).alias("attachments"),
    )
    attachments = flatten("turns.attachments")
    return (
        turns_df.groupBy("conv_id", "segment")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            size("turns").cast("long").alias("n_turns"),
            array_join("turns.text", "").alias("formatted"),
            array_compact("turns.loss").alias("loss_spans"),
            attachments.alias("attachments"),
            _array_sum(attachments.n_tokens).alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of (`role`, `text`) structs, one per turn."""
    turns = F.filter(split(formatted, rf"\Q{TURN_END}\E"), lambda turn: turn != "")
    return transform(
        turns,
        lambda turn: struct(
            unescape(
                substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
            ).alias("role"),
            unescape(substring_index(turn, ROLE_END, -1)).alias("text"),
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator. Runs in time linear in the text length."""

    def concat_spans(chunks: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: unescape(_extract_span(chunks, span))),
            "",
        )

    # Bind the chunks to a lambda argument so the text is split once rather than once per span.
    return transform(
        array(regexp_extract_all(formatted, lit(f"(?s).{{1,{_TEXT_CHUNK_SIZE}}}"), 0)),
        concat_spans,
    )[0]


def _extract_span(chunks: Column, span: Column) -> Column:
    first_chunk, last_chunk = (
        floor(offset / _TEXT_CHUNK_SIZE).cast("int")
        for offset in (span.start, span.start + span.length)
    )
    chunk_text = array_join(
        transform(sequence(first_chunk, last_chunk), lambda index: get(chunks, index)),
        "",
    )
    return chunk_text.substr(
        (span.start % _TEXT_CHUNK_SIZE + 1).cast("int"), span.length
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _render_part(part: Column, visitor: Visitor) -> Column:
    """Return a struct with the part's rendered text and, for attachments, its type, reference and token count."""
    rendered = escape(part.text)
    n_tokens = lit(None).cast("long")
    for part_type, count_tokens in visitor.items():
        rendered = when(part.type == part_type, f"<|{part_type}|>").otherwise(rendered)
        n_tokens = when(
            part.type == part_type, greatest(count_tokens(part), lit(1))
        ).otherwise(n_tokens)
    fields = {
        "shown": rendered,
        "type": part.type,
        "reference": part.reference,
        "n_tokens": n_tokens,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _locate_attachments(parts: Column, content_start: Column) -> Column:
    def add_start_offset(part: Column, index: Column) -> Column:
        start = content_start + length(array_join(F.slice(parts.shown, 1, index), ""))
        return when(
            part.n_tokens.isNotNull(),
            part.dropFields("shown").withField("start", start),
        )

    return array_compact(transform(parts, add_start_offset))

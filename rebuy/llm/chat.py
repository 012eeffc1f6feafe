"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.expressions import let, null_to_empty, prefix_scan
from rebuy.operators.joins import lookup_join
from rebuy.operators.ranking import with_running_totals
from rebuy.sources.folders import materialize_with_counts

_CHAR_BYTES = 4
_TURN_SORT_COLUMNS = ("unnumbered", "position", "turn_no", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``before_role``, role, ``before_text``, text, ``after_text`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any marker.
    This prevents turn injection, and removing the escape backslashes restores the original.
    """

    before_role: str = "<turn>"
    before_text: str = "<text>"
    after_text: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        reserved = {marker[:1] for marker in markers} | {"\\"}
        if any(
            len(marker) < 2 or marker[0] == "\\" or reserved & set(marker[1:])
            for marker in markers
        ):
            raise ValueError(
                "A marker needs two characters, no backslash, and no marker's first character inside."
            )
        if sum(
            marker.startswith(prefix) for marker in markers for prefix in markers
        ) > len(markers):
            raise ValueError("No marker may begin with another.")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in the text."""
        marker_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in astuple(self)
        )
        return F.regexp_replace(text, rf"\\|{marker_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Remove escape backslashes to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""
        pattern = F.lit("(?s)" + "(.*?)".join(map(re.escape, astuple(self))))
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span."""

        def extract_span(utf32: Column, span: Column) -> Column:
            """Slice with constant-time indexing. Start one character early because decoding drops a leading BOM."""
            span_bytes = utf32.substr(
                _CHAR_BYTES * (span.start - 1) + 1,
                _CHAR_BYTES * (span.end - span.start + 1),
            )
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        return let(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(
                loss_spans, lambda span: extract_span(utf32, span)
            ),
        )


def format_conversations(
    records: DataFrame,
    position: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render the ``turns`` of each ``conv_id`` as rows of ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Spans are zero-based, end-exclusive (start, end) code point offsets of the text from ``trained_roles``.
    A conversation of up to ``part_chars`` characters yields one row with ``is_whole`` set. Longer ones are
    split so that no task has to hold all their turns: part n (zero-based) contains the turns whose start offset
    satisfies ``offset // part_chars == n``. Individual turns are never split.

    Records within a conversation are ordered by the ``position`` column, nulls last, with ties broken by turn
    index, role and text. Duplicate rows produce duplicate turns, null roles and texts become empty strings, and
    records with a null id form one conversation. Records without turns are skipped. Other columns are ignored.
    """
    position_col = F.col(position) if position else F.lit(0)
    turns = records.select(
        "conv_id",
        position_col.alias("position"),
        F.posexplode_outer("turns").alias("turn_no", "turn"),
    )
    role = null_to_empty("turn.role")
    text = null_to_empty("turn.text")
    overhead_chars = len("".join(astuple(template))) + 1
    turns_with_length = (
        turns.filter(F.col("turn_no").isNotNull())
        .select(
            "conv_id", "position", "turn_no", role.alias("role"), text.alias("text")
        )
        .withColumn("unnumbered", F.col("position").isNull())
        .withColumn("conv_key", F.xxhash64("conv_id"))
        .withColumn(
            "chars",
            sum(F.length(template.escape(F.col(name))) for name in ("role", "text"))
            + overhead_chars,
        )
    )
    parts = (
        _assign_parts(turns_with_length, part_chars)
        .groupBy("conv_id", "part", "is_whole")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS, "chars"))).alias(
                "turns"
            )
        )
    )

    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role),
            template.escape(turn.role),
            F.lit(template.before_text),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(
            render_header(turn),
            template.escape(turn.text),
            F.lit(template.after_text + "\n"),
        )

    def get_loss_span(turn: Column, end: Column) -> Column:
        start = end - turn.chars + F.length(render_header(turn))
        span = F.struct(
            start.alias("start"), (end - len(template.after_text) - 1).alias("end")
        )
        return F.when(turn.role.isin(*trained_roles), span)

    return parts.select(
        "conv_id",
        "part",
        F.array_join(F.transform("turns", render_turn), "").alias("formatted"),
        F.array_compact(
            F.zip_with("turns", prefix_scan(F.col("turns.chars")), get_loss_span)
        ).alias("loss_spans"),
        "is_whole",
    )


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part`` and ``is_whole``. Only oversized conversations need offsets, computed by a distributed prefix sum."""
    sizes = turns.groupBy("conv_key").agg(F.sum("chars").alias("chars"))
    oversized, num_oversized = materialize_with_counts(
        sizes.filter(F.col("chars") > part_chars).select("conv_key")
    )
    single_part = lookup_join(
        turns, oversized, ["conv_key"], "left_anti", lookup_rows=num_oversized
    )
    single_part = single_part.withColumns(
        {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    )
    if not num_oversized:
        return single_part
    distinct_turns = (
        lookup_join(
            turns, oversized, ["conv_key"], "left_semi", lookup_rows=num_oversized
        )
        .groupBy(*turns.columns)
        .agg(F.count("*").alias("copies"))
    )
    with_offsets = with_running_totals(
        distinct_turns,
        ["conv_key"],
        _TURN_SORT_COLUMNS,
        {"offset": F.col("chars") * F.col("copies")},
    )
    exploded = with_offsets.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    part = F.call_function(
        "div",
        F.col("offset_before") + F.col("copy") * F.col("chars"),
        F.lit(part_chars),
    )
    return single_part.unionByName(
        exploded.select(
            *turns.columns, part.alias("part"), F.lit(False).alias("is_whole")
        )
    )

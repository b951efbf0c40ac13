"""Format chat turns as training text with a loss mask, using only native Spark expressions.

Each message is written as ``<turn>role<text>content</turn>`` followed by a newline. Consecutive turns with the same
role are merged into one message, separated by ``<more>``. If a role or text contains one of these four control tags,
with any number of backslashes after the ``<``, it is escaped with one more backslash. All other content is
unchanged, so input text cannot inject a turn and :func:`parse_formatted_text` restores every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.llm.arrays import running_sum
from tallyhouse.operators.skew import PrefixScan
from tallyhouse.scratch import stage

TURNS_PER_PART = 1024

_OPEN = "<turn>"
_TEXT = "<text>"
_MORE = "<more>"
_CLOSE = "</turn>\n"
_ESCAPED_BRACKET = r"<\\"
_CONTROL_TAG_LOOKAHEAD = r"(?=\\*+(?:turn|text|more|/turn)>)"


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans)`` training examples.

    ``loss_spans`` holds the ``start`` and ``end`` offsets of each text from ``trained_role``. A typical conversation
    has a single part, numbered 0. One with more than ``turns_per_part`` rows is split in order into parts of that
    size, so no single task has to hold the whole conversation. Messages are not merged across parts.

    A null role or text is treated as empty, and null turn numbers sort first. Ties are broken by role and then text,
    and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Extra columns are ignored,
    and empty input produces an empty result.
    """
    short_df, long_df = split_into_parts(turns_df, turns_per_part)
    return format_parts(
        short_df if long_df is None else short_df.unionByName(long_df), trained_role
    )


def split_into_parts(
    turns_df: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(conv_id, part, turn)`` rows for single-part conversations and for multi-part ones (or ``None``)."""
    role, text = (
        f"coalesce(CAST({column} AS STRING), '') AS {column}"
        for column in ("role", "text")
    )
    normalized_df = turns_df.selectExpr(
        "conv_id", "0L AS part", f"struct(turn, {role}, {text}) AS turn"
    )
    turn_counts_df = normalized_df.groupBy(*alias_exprs(long_id="conv_id")).count()
    long_ids = stage(turn_counts_df.filter(f"count > {turns_per_part}"))
    join_condition = F.expr("conv_id <=> long_id")
    if not long_ids.row_count:
        return normalized_df, None
    long_df = normalized_df.join(long_ids.rows, join_condition, "left_semi")
    indexed_df = PrefixScan(["conv_id"], splits_keys=True).before(
        long_df, ["turn"], earlier=("sum", "1")
    )
    parts_df = indexed_df.selectExpr(
        "conv_id", f"coalesce(earlier, 0) DIV {turns_per_part} AS part", "turn"
    )
    return normalized_df.join(long_ids.rows, join_condition, "left_anti"), parts_df


def format_parts(parts_df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Build ``text`` and ``loss_spans`` for each part produced by :func:`split_into_parts`."""
    # Accumulate indices rather than text to avoid copying the text at every step.
    role_runs = """aggregate(
        turns.role,
        CAST(array() AS ARRAY<STRUCT<role: STRING, first: INT, size: INT>>),
        (runs, role) -> IF(
            try_element_at(runs, -1).role <=> role,
            array_append(
                slice(runs, 1, size(runs) - 1),
                named_struct('role', role, 'first', element_at(runs, -1).first, 'size', element_at(runs, -1).size + 1)),
            array_append(runs, named_struct(
                'role', role,
                'first', coalesce(try_element_at(runs, -1).first + try_element_at(runs, -1).size, 1),
                'size', 1))))"""
    header = f"concat({literal(_OPEN)}, {_escape_control_tags('message.role')}, {literal(_TEXT)})"
    segments = f"""flatten(transform({role_runs}, message ->
        transform(slice(turns, message.first, message.size), (turn, i) -> named_struct(
            'before', IF(i = 0, {header}, {literal(_MORE)}),
            'content', {_escape_control_tags("turn.text")},
            'after', IF(i = message.size - 1, {literal(_CLOSE)}, ''),
            'trained', message.role = {literal(trained_role)}))))"""
    end_offsets = running_sum(
        "transform(segments, it -> length(it.before) + length(it.content) + length(it.after))"
    )
    spans = f"""array_compact(zip_with(segments, {end_offsets}, (it, stop) -> IF(it.trained, named_struct(
        'start', stop - length(it.after) - length(it.content), 'end', stop - length(it.after)), NULL)))"""
    text = "array_join(transform(segments, it -> concat(it.before, it.content, it.after)), '')"
    return (
        parts_df.groupBy("conv_id", "part")
        .agg(*alias_exprs(turns="sort_array(collect_list(turn))"))
        .select("conv_id", "part", *alias_exprs(segments=segments))
        .select("conv_id", "part", *alias_exprs(text=text, loss_spans=spans))
    )


def parse_formatted_text(formatted_df: DataFrame) -> DataFrame:
    """Add the parsed ``turns`` (``role``, ``text``) and ``loss_text``, the unescaped text inside the loss spans."""
    messages = f"array_remove(split(text, {literal(_CLOSE)}), '')"
    role = f"substring(substring_index(message, {literal(_TEXT)}, 1), {len(_OPEN) + 1})"
    contents = (
        f"split(substring_index(message, {literal(_TEXT)}, -1), {literal(_MORE)})"
    )
    turn = f"named_struct('role', {_unescape_control_tags(role)}, 'text', {_unescape_control_tags('content')})"
    span_text = _unescape_control_tags(
        "substring(text, span.start + 1, span.end - span.start)"
    )
    return formatted_df.withColumns(
        {
            "turns": F.expr(
                f"flatten(transform({messages}, message -> transform({contents}, content -> {turn})))"
            ),
            "loss_text": F.expr(
                f"array_join(transform(loss_spans, span -> {span_text}), '')"
            ),
        }
    )


def _escape_control_tags(text: str) -> str:
    return f"regexp_replace({text}, {literal('<' + _CONTROL_TAG_LOOKAHEAD)}, {literal(_ESCAPED_BRACKET)})"


def _unescape_control_tags(text: str) -> str:
    return f"regexp_replace({text}, {literal(_ESCAPED_BRACKET + _CONTROL_TAG_LOOKAHEAD)}, '<')"

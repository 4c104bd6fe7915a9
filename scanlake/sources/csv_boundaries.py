"""Detect CSV record boundaries in parallel across all splits of a file.

A task cannot know whether its split starts inside a quoted field. A first pass therefore summarizes
each split for both initial states, using the few lines whose quotes can open a field. Composing the
summaries in file order resolves each split's initial state and the number of preceding records.
After that, quote parity is enough to assign each line to a record during the file scan. Only the
text of multiline records is shuffled or materialized, and everything uses built-in expressions.

Quote counting needs a list of the lines whose literal quotes would be miscounted. If that list is
too large to broadcast, all lines are instead shuffled once and materialized with their positions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    left,
    length,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from scanlake.functions.csv_fields import (
    count_fields,
    ends_in_quotes,
    has_unpaired_quote,
)
from scanlake.operators.frames import coalesce_if_small, estimate_size_in_bytes
from scanlake.operators.ordering import add_partition_running_count
from scanlake.scratch import materialize
from scanlake.session import defaults

LEADING_RECORDS = 4
"""Number of records at the start of each file that can be read without scanning the rest."""

MAX_BROADCAST_SPLITS_BYTES = 32 << 20
"""Fits about a million splits. Above this, lines are shuffle-joined to their split summaries."""

_SPLIT_KEY = ["source", "start"]
# Line IDs are increasing, so they compress to about half their size on disk.
_STORED_ID_BYTES = 4

# The summaries use SQL strings: built from Columns, they take longer to plan than to execute.
_SPLIT_WINDOW = "PARTITION BY source, start ORDER BY first"
_SPLIT_LINES_WINDOW = "PARTITION BY filepath, split ORDER BY id"
_TASK_WINDOW = "PARTITION BY task ORDER BY first"
_FILE_WINDOW = "PARTITION BY filepath ORDER BY volume, start"
_FULL_FILE_WINDOW = (
    f"({_FILE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


class AssembledRecords(NamedTuple):
    """See :class:`scanlake.sources.csv_files.CsvFiles`."""

    lines: DataFrame
    records: DataFrame
    leading: DataFrame
    spanning: DataFrame


def assemble_records(
    lines_df: DataFrame, delimiter: str, filepath: Column, volume: Column
) -> AssembledRecords:
    """Assign each ``line`` to a record and concatenate each record's lines with ``line_end``.

    A split is identified by its ``source`` and ``start`` offset. Each split's rows must be
    contiguous and ordered in ``lines_df``, and partitioning must be deterministic across reads.
    Line numbers are generated unless a ``lineno`` column exists. ``filepath`` and ``volume``
    identify the file that a source belongs to and which part of that file it is.

    Record length is unlimited. If a file ends inside quotes, the opening quote is treated as a
    stray quote, and every line from that record onward becomes a separate record.
    """
    line = col("line")
    lines_df = lines_df.withColumns(
        {
            "id": monotonically_increasing_id(),
            "task": spark_partition_id(),
            "text": when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
                line
            ),
            "unpaired": has_unpaired_quote(line),
        }
    ).drop("line")
    segments_df = _summarize_segments(lines_df, delimiter)
    splits_df = materialize(
        _resolve_split_states(segments_df, filepath, volume), "splits"
    )
    quote_counted_df = _assign_records_by_quote_count(lines_df, segments_df, splits_df)
    assigned_df = (
        _assign_records_by_window(lines_df, splits_df, delimiter)
        if quote_counted_df is None
        else quote_counted_df
    )

    position_cols = [
        "filepath",
        "recno",
        "split",
        "lineno",
        "first_whole",
        "last_whole",
    ]
    field_count = count_fields("text", delimiter)
    is_leading = col("recno") <= LEADING_RECORDS
    single_line_field_count = when(~col("spans"), field_count)
    annotated_df = assigned_df.withColumns(
        {"width": single_line_field_count, "is_leading": is_leading}
    )
    if quote_counted_df is None:
        with defaults(lines_df.sparkSession):
            annotated_df = materialize(
                annotated_df, "placed_lines", "spans", "is_leading"
            )
    assembled_df = materialize(
        annotated_df.filter("spans OR is_leading")
        .groupBy(*position_cols[:2], "splits", "records", "spans")
        .agg(
            *(F.expr(f"min({name}) AS {name}") for name in position_cols[2:]),
            F.expr("max(lineno) AS last_lineno"),
            F.expr(
                "array_join(sort_array(collect_list(struct(lineno, text))).text, min(line_end))"
            ).alias("text"),
        )
        .withColumns({"width": field_count, "is_leading": is_leading}),
        "gathered_records",
        "is_leading",
    )
    single_line_df = annotated_df.filter("NOT spans").withColumn(
        "last_lineno", col("lineno")
    )
    output_cols = [*position_cols, "last_lineno", "text", "width"]
    multiline_df = assembled_df.filter("spans").selectExpr(*output_cols)
    leading_df = assembled_df.filter("is_leading").selectExpr(
        *output_cols, "splits", "records"
    )
    return AssembledRecords(
        assigned_df,
        single_line_df.selectExpr(*output_cols).union(multiline_df),
        leading_df,
        multiline_df,
    )


def _add_quote_transitions(lines_df: DataFrame, delimiter: str) -> DataFrame:
    """Flag lines that end in quotes when starting outside (``opens``) or inside (``stays_open``)."""
    return lines_df.withColumns(
        {
            "opens": ends_in_quotes("text", delimiter),
            "stays_open": ends_in_quotes("text", delimiter, starts_in_quotes=True),
        }
    )


def _summarize_segments(lines_df: DataFrame, delimiter: str) -> DataFrame:
    """Return one row per segment, with the composed quote transition of its split up to that point.

    A segment (the ``stretch`` column) starts at the beginning of a split or at a marker line
    (``mark``): one that has an unpaired quote or can open a quoted field. Other lines can only
    close a field, and only the first to do so matters. A file of single-line records therefore has
    one segment per split, regardless of how many fields are quoted.
    """
    flagged_df = _add_quote_transitions(lines_df, delimiter).withColumns(
        {"blank": col("text") == "", "mark": F.expr("unpaired OR opens")}
    )
    counted_df = add_partition_running_count(
        add_partition_running_count(flagged_df, "mark", "stretch"), "blank", "blanks"
    )
    summary_sql = """struct(
        min(task) AS task,
        min(id) AS first,
        max(id) AS last,
        count_if(NOT blank) AS filled,
        max(id - blanks) AS filled_to_end,
        count_if(mark) AS marks,
        bool_or(unpaired) AS unpaired,
        bool_or(opens) AS opens,
        bool_and(stays_open OR NOT mark) AS stays_open,
        min(if(mark OR stays_open, NULL, id)) AS closer,
        min(if(mark OR stays_open, NULL, id - blanks)) AS filled_to_closer
    ) AS summary"""
    segments_df = counted_df.groupBy(*_SPLIT_KEY, "stretch").agg(F.expr(summary_sql))
    return _compose_transitions(
        segments_df.selectExpr(*_SPLIT_KEY, "summary.*"),
        _SPLIT_WINDOW,
        from_outside="opens AND closer IS NULL",
        from_inside="stays_open AND closer IS NULL",
    )


def _compose_transitions(
    transitions_df: DataFrame, window_spec: str, from_outside: str, from_inside: str
) -> DataFrame:
    """Add the ``flips`` and ``fixed`` columns required by :func:`_starts_in_quotes_sql`.

    Each row is a transition that preserves the quote state, flips it, or resets it to a constant.
    Any sequence of transitions therefore reduces to the last reset and the flips that follow it.
    """
    flip_count = _preceding_sum_sql(
        f"int(({from_outside}) AND NOT ({from_inside}))", window_spec
    )
    reset_state = (
        f"if(({from_outside}) = ({from_inside}), int({from_outside}) + flips, NULL)"
    )
    with_flips_df = transitions_df.selectExpr("*", f"{flip_count} AS flips")
    return with_flips_df.selectExpr(
        "*",
        f"last({reset_state}) IGNORE NULLS OVER {_preceding_rows_window(window_spec)} AS fixed",
    )


def _starts_in_quotes_sql(initial_state: str) -> str:
    return f"((coalesce(fixed, int({initial_state})) + flips) % 2 = 1)"


class _QuoteState(NamedTuple):
    """SQL predicates for whether a segment is in quotes ``before`` and ``after`` its marker line."""

    before: str
    after: str

    @classmethod
    def given(cls, split_starts_in_quotes: str) -> _QuoteState:
        before = _starts_in_quotes_sql(split_starts_in_quotes)
        return cls(before, f"if({before}, stays_open, opens)")

    @property
    def misleading(self) -> str:
        """SQL for the marker and closing line IDs, each null unless quote parity miscounts it."""
        marker_miscounted = f"unpaired != ({self.before} != {self.after})"
        return f"if({marker_miscounted}, first, NULL), if({self.after}, closer, NULL)"


def _split_summary_sql(starts_in_quotes: str) -> str:
    """Return SQL that aggregates a split's segments for the given initial quote state."""
    state = before, after = _QuoteState.given(starts_in_quotes)
    records_after_marker = (
        f"if({after}, zeroifnull(filled_to_end - filled_to_closer), filled - marks)"
    )
    nonblank_to_opening = (
        f"max(if({after} AND NOT {before}, filled_to_end - filled + 1, NULL))"
    )
    return f"""struct(
        sum(if({before}, 0, marks) + {records_after_marker}) AS own_records,
        max_by({after} AND closer IS NULL, first) AS ends_inside,
        max(if({after} AND NOT {before}, first, NULL)) AS last_opening,
        max(filled_to_end) - {nonblank_to_opening} AS filled_past_opening,
        bool_or({before} OR {after}) AS has_spans,
        sum(size(array_compact(array({state.misleading})))) AS misleads
    )"""


def _resolve_split_states(
    segments_df: DataFrame, filepath: Column, volume: Column
) -> DataFrame:
    """Resolve each split's initial quote state (``begins_inside``) and running count offsets.

    Records ``first_whole`` through ``last_whole`` are fully contained in the split. Quotes are
    ignored from line ``stray_from`` onward.
    """
    agg_exprs = (
        "min(first) AS first",
        "max(last) AS last",
        "sum(filled) AS filled",
        f"{_split_summary_sql('false')} AS outside",
        f"{_split_summary_sql('true')} AS inside",
    )
    summaries_df = (
        segments_df.groupBy(*_SPLIT_KEY, "task")
        .agg(*map(F.expr, agg_exprs))
        .withColumns({"filepath": filepath, "volume": volume})
    )
    starts_in_quotes = _starts_in_quotes_sql("false")
    resolved_df = _compose_transitions(
        summaries_df, _FILE_WINDOW, "outside.ends_inside", "inside.ends_inside"
    )
    resolved_df = resolved_df.selectExpr(
        "*",
        f"row_number() OVER ({_FILE_WINDOW}) AS split",
        f"{starts_in_quotes} AS begins_inside",
        f"if({starts_in_quotes}, inside, outside) AS outcome",
    )

    last_opening_split = (
        f"max(if(outcome.last_opening IS NULL, NULL, split)) OVER {_FULL_FILE_WINDOW}"
    )
    stray_quote_split = f"if(last(outcome.ends_inside) OVER {_FULL_FILE_WINDOW}, {last_opening_split}, NULL)"
    ignore_quotes_from = """CASE
        WHEN split = stray_split THEN last_opening
        WHEN split > stray_split THEN first END"""
    split_record_count = """CASE
        WHEN split = stray_split THEN own_records + filled_past_opening
        WHEN split > stray_split THEN filled
        ELSE own_records END"""
    records_before = _preceding_sum_sql("own_records", _FILE_WINDOW)
    complete_record_count = "own_records - int(ends_inside AND stray_from IS NULL)"
    flips_before = _preceding_sum_sql("int(begins_inside != ends_inside)", _TASK_WINDOW)
    return (
        resolved_df.selectExpr("*", "outcome.*", f"{stray_quote_split} AS stray_split")
        .withColumns(
            {
                "stray_from": F.expr(ignore_quotes_from),
                "own_records": F.expr(split_record_count),
            }
        )
        .selectExpr(
            *_SPLIT_KEY,
            *("filepath", "split", "first", "last"),
            *("begins_inside", "has_spans", "misleads", "stray_from"),
            f"max(split) OVER {_FULL_FILE_WINDOW} AS splits",
            f"sum(own_records) OVER {_FULL_FILE_WINDOW} AS records",
            f"{records_before} + 1 AS first_whole",
            f"{records_before} + {complete_record_count} AS last_whole",
            f"{_preceding_sum_sql('last - first + 1', _FILE_WINDOW)} AS lines_before",
            f"{records_before} - {_preceding_sum_sql('own_records', _TASK_WINDOW)} AS record_shift",
            f"int(begins_inside) + {flips_before} AS turn_shift",
        )
    )


def _assign_records_by_quote_count(
    lines_df: DataFrame, segments_df: DataFrame, splits_df: DataFrame
) -> DataFrame | None:
    """Assign lines to records without a shuffle; return None if a lookup is too large to broadcast.

    A literal quote, as in ``27"``, breaks quote parity if its split also has a multiline record.
    The split summaries give the number of such lines, so the size is checked before listing them.
    """
    if estimate_size_in_bytes(splits_df) > MAX_BROADCAST_SPLITS_BYTES:
        return None
    miscounted_splits_df = splits_df.filter("has_spans AND misleads > 0")
    lines_df = lines_df.join(broadcast(splits_df), _SPLIT_KEY, "left")
    flips_state = F.expr("unpaired AND has_spans")
    if (
        num_miscounted := coalesce_if_small(miscounted_splits_df)
        .agg(F.sum("misleads"))
        .first()[0]
    ):
        sql_conf = lines_df.sparkSession._jsparkSession.sessionState().conf()
        if num_miscounted * _STORED_ID_BYTES > sql_conf.autoBroadcastJoinThreshold():
            return None
        lines_df = lines_df.join(
            broadcast(_find_miscounted_lines(segments_df, miscounted_splits_df)),
            "id",
            "left",
        )
        flips_state = flips_state != isnotnull("misleading")
    lines_df = add_partition_running_count(
        lines_df.withColumn("turns", _fail_if_source_changed(flips_state)),
        "turns",
        "turned",
    )
    ends_inside = F.expr("(turned + turn_shift) % 2 = 1")
    lines_df = _add_boundary_flags(lines_df, ends_inside != col("turns"), ends_inside)
    return _filter_record_lines(
        add_partition_running_count(lines_df, "starts", "started"),
        "started + record_shift",
    )


def _find_miscounted_lines(
    segments_df: DataFrame, miscounted_splits_df: DataFrame
) -> DataFrame:
    """Return the IDs of lines in the given splits where quote parity gives the wrong state."""
    line_ids_sql = f"explode(array_compact(array({_QuoteState.given('begins_inside').misleading}))) AS id"
    joined_df = segments_df.join(
        miscounted_splits_df.select(*_SPLIT_KEY, "begins_inside"), _SPLIT_KEY
    )
    return materialize(
        joined_df.selectExpr(line_ids_sql, "true AS misleading"), "misleading_lines"
    )


def _assign_records_by_window(
    lines_df: DataFrame, splits_df: DataFrame, delimiter: str
) -> DataFrame:
    """Assign lines to records by tracking the quote state with a window over each split.

    This costs one shuffle but needs no list of miscounted lines. As in
    :func:`_compose_transitions`, the state is the last reset with all later flips applied.
    The first line of a split always resets the state.
    """
    lines_df = _add_quote_transitions(lines_df, delimiter).withColumn(
        "flip", F.expr("opens AND NOT stays_open")
    )
    can_broadcast = estimate_size_in_bytes(splits_df) <= MAX_BROADCAST_SPLITS_BYTES
    lines_df = add_partition_running_count(lines_df, "flip", "flips").join(
        broadcast(splits_df) if can_broadcast else splits_df, _SPLIT_KEY, "left"
    )
    reset_state = """flips + int(CASE
        WHEN id = first THEN if(begins_inside, stays_open, opens)
        WHEN opens = stays_open THEN opens END)"""
    last_reset_state = (
        f"last(fixes) IGNORE NULLS OVER {_preceding_rows_window(_SPLIT_LINES_WINDOW)}"
    )
    starts_in_quotes = (
        f"coalesce(({last_reset_state} + flips - int(flip)) % 2 = 1, begins_inside)"
    )
    lines_df = lines_df.withColumn(
        "fixes", _fail_if_source_changed(F.expr(reset_state))
    )
    lines_df = lines_df.withColumn("inside", F.expr(starts_in_quotes))
    lines_df = _add_boundary_flags(
        lines_df, col("inside"), F.expr("if(inside, stays_open, opens)")
    )
    running_record_count = (
        f"count_if(starts) OVER ({_SPLIT_LINES_WINDOW} ROWS UNBOUNDED PRECEDING)"
    )
    return _filter_record_lines(
        lines_df.withColumn("started", F.expr(running_record_count)),
        "first_whole - 1 + started",
    )


def _fail_if_source_changed(value: Column) -> Column:
    """Return ``value``, failing the job if the line ID is outside its split summary's range."""
    is_in_range = col("id").between(col("first"), col("last"))
    source_changed_error = raise_error("A file has changed while it was being read")
    return when(is_in_range, value).otherwise(source_changed_error)


def _add_boundary_flags(
    lines_df: DataFrame, starts_inside: Column, ends_inside: Column
) -> DataFrame:
    """Flag whether each line ``starts`` a record and whether that record ``spans`` lines."""
    quoting_enabled = F.expr("stray_from IS NULL OR id < stray_from")
    is_continuation = quoting_enabled & starts_inside
    return lines_df.withColumns(
        {
            "starts": (col("text") != "") & ~is_continuation,
            "spans": is_continuation | (quoting_enabled & ends_inside),
        }
    )


def _filter_record_lines(lines_df: DataFrame, recno_sql: str) -> DataFrame:
    """Keep only lines that belong to a record, leaving each split contiguous and in order."""
    lineno_sql = (
        "lineno"
        if "lineno" in lines_df.columns
        else "lines_before + id - first + 1 AS lineno"
    )
    return lines_df.filter("starts OR spans").selectExpr(
        *("filepath", "split", lineno_sql, f"{recno_sql} AS recno", "starts", "spans"),
        *("text", "line_end", "first_whole", "last_whole", "splits", "records"),
    )


def _preceding_rows_window(window_spec: str) -> str:
    return f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _preceding_sum_sql(expr: str, window_spec: str) -> str:
    return f"coalesce(sum({expr}) OVER {_preceding_rows_window(window_spec)}, 0)"

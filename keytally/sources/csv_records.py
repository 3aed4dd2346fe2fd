"""Quote-aware CSV record rebuilding from a table of physical lines.

Input rows are ``(file_name, byte_offset, value)``: one row per physical
line, possibly repeated (copies share file and offset).  A CSV field that
opens with a double quote ends at a quote followed by a comma or the line
end; doubled quotes inside are one quote, and a line end inside the field
joins the next line with a line feed.  Whether a line starts a new record
therefore depends on every earlier line of its file.

Plan, built to stay parallel when one file holds a large share of all lines:

1. Each line gets a *transition*: the quote state at its end if it starts
   outside a quoted field, and if it starts inside one.  Both are regular
   expression tests, evaluated in the scan stage.  A transition is one of
   four maps of {outside, inside}: identity, swap, constant-outside,
   constant-inside.
2. Files are cut into byte chunks of ``chunk_bytes``.  A window over each
   (file, chunk), ordered by offset, composes the transitions of the lines
   before each line (the latest constant line plus the parity of swaps
   since), symbolically in the chunk's unknown start state.
3. A per-chunk summary (at most one row per chunk) is scanned the same way
   with a window per file to fix every chunk's start state; it is joined back.
4. Lines that start outside a field start records (blank and header lines
   there are skipped); every other line belongs to the latest record start.

Steps 1-4 shuffle only offsets and flags.  The line text is then attached by
one join and gathered per record by one grouping.  No task ever holds more
than one chunk of one file, or one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.text import is_blank
from keytally.session import reliable_checkpoint

DEFAULT_CHUNK_BYTES = 64 * 1024 * 1024

# Content of a quoted field: any non-quote, a doubled quote, or a lone quote
# that is not followed by a comma, a quote or the end (it stays literal).
_QC = r'(?:[^"]++|""|"(?![",]|\z))*+'
# Zero or more complete fields with their commas, then a quoted field still
# open at the end of the text.
_OPEN_TAIL = r'(?:(?:"' + _QC + r'"|[^,"][^,]*+)?,)*+"' + _QC + r'\z'
ENDS_INSIDE_FROM_OUTSIDE = "^" + _OPEN_TAIL
ENDS_INSIDE_FROM_INSIDE = r"^(?:" + _QC + r"\z|" + _QC + r'",' + _OPEN_TAIL + ")"
# One field after a comma: closed quoted, quoted and open to the end,
# unquoted, or empty.
FIELD = r',("' + _QC + r'"(?=,|\z)|"' + _QC + r'\z|[^,"][^,]*+|(?=,|\z))'
# A quoted field's text (after the opening quote) is closed when it ends in
# an odd run of quotes.
_CLOSED_BODY = r'(?:^|[^"])(?:"")*"\z'

_BOM = "\ufeff"


def _parity(c: Column) -> Column:
    return F.pmod(c, F.lit(2)) == F.lit(1)


def _xor(a: Column, b: Column) -> Column:
    return a != b


def record_assignment(lines: DataFrame, header: str | None = None,
                      chunk_bytes: int = DEFAULT_CHUNK_BYTES, order_col: str = "byte_offset",
                      chunk_col: str | None = None) -> DataFrame:
    """Map every line that belongs to a record to the position of the record's first line.

    ``order_col`` orders the lines of a file (a byte offset, or any key that
    sorts like one); lines are cut into chunks by ``chunk_col`` when given
    (ordered within a file), else by ``order_col // chunk_bytes``.  Returns
    ``file_name, <order_col>, record_offset`` (one row per distinct line;
    blank and header lines between records are left out).  Only positions
    and two regex flags per line are shuffled here, never the text; the
    narrow per-line result is checkpointed once because both the chunk
    summary and the final assignment read it.
    """
    chunk = F.col(chunk_col) if chunk_col else F.floor(F.col(order_col) / F.lit(chunk_bytes))
    ln = lines.select(
        "file_name", F.col(order_col).alias("byte_offset"), chunk.alias("_chunk"),
        F.col("value").rlike(ENDS_INSIDE_FROM_OUTSIDE).alias("_a"),
        F.col("value").rlike(ENDS_INSIDE_FROM_INSIDE).alias("_b"),
        _skip_expr(header).alias("_skip"))
    w = Window.partitionBy("file_name", "_chunk").orderBy("byte_offset")
    ln = ln.withColumn("_copy", F.coalesce(F.lag("byte_offset").over(w) == F.col("byte_offset"), F.lit(False)))
    ln = ln.where(~F.col("_copy")).drop("_copy")
    ln = ln.withColumn("_const", F.col("_a") == F.col("_b"))
    ln = ln.withColumn("_swap", (F.col("_a") & ~F.col("_b")).cast("int"))

    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ln = ln.withColumn("_swaps", F.sum("_swap").over(upto) - F.col("_swap"))
    ln = ln.withColumn("_lc", F.last(F.when(F.col("_const"), F.struct(
        F.col("_a").alias("v"), (F.sum("_swap").over(upto)).alias("s"))), ignorenulls=True).over(before))
    # Start state of each line for a chunk starting outside (F) or inside (T).
    for tag, start in (("F", F.lit(False)), ("T", F.lit(True))):
        state = F.when(F.col("_lc").isNotNull(),
                       _xor(F.col("_lc.v"), _parity(F.col("_swaps") - F.col("_lc.s")))
                       ).otherwise(_xor(start, _parity(F.col("_swaps"))))
        ln = ln.withColumn(f"_in{tag}", state)
        ln = ln.withColumn(f"_end{tag}", F.when(F.col(f"_in{tag}"), F.col("_b")).otherwise(F.col("_a")))
        ln = ln.withColumn(f"_start{tag}", ~F.col(f"_in{tag}") & ~F.col("_skip"))
    for tag in ("F", "T"):
        ln = ln.withColumn(f"_ls{tag}", F.last(F.when(F.col(f"_start{tag}"), F.col("byte_offset")),
                                                ignorenulls=True).over(upto))
    ln = reliable_checkpoint(ln.select("file_name", "byte_offset", "_chunk", "_skip", "_inF", "_inT",
                                       "_endF", "_endT", "_lsF", "_lsT"))

    chunks = ln.groupBy("file_name", "_chunk").agg(F.max_by(
        F.struct("_endF", "_endT", "_lsF", "_lsT"), F.col("byte_offset")).alias("_last"))
    chunks = chunks.select("file_name", "_chunk", "_last.*")
    cw = Window.partitionBy("file_name").orderBy("_chunk")
    c_before = cw.rowsBetween(Window.unboundedPreceding, -1)
    c_upto = cw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn("_cswap", (F.col("_endF") & ~F.col("_endT")).cast("int"))
    chunks = chunks.withColumn("_cswaps", F.sum("_cswap").over(c_upto) - F.col("_cswap"))
    chunks = chunks.withColumn("_clc", F.last(F.when(F.col("_endF") == F.col("_endT"), F.struct(
        F.col("_endF").alias("v"), F.sum("_cswap").over(c_upto).alias("s"))), ignorenulls=True).over(c_before))
    chunks = chunks.withColumn("_cin", F.when(
        F.col("_clc").isNotNull(), _xor(F.col("_clc.v"), _parity(F.col("_cswaps") - F.col("_clc.s")))
    ).otherwise(_parity(F.col("_cswaps"))))
    chunks = chunks.withColumn("_cls", F.when(F.col("_cin"), F.col("_lsT")).otherwise(F.col("_lsF")))
    chunks = chunks.withColumn("_carry", F.last("_cls", ignorenulls=True).over(c_before))
    chunks = chunks.select("file_name", "_chunk", "_cin", "_carry")

    # One row per chunk: AQE broadcasts it when small, else joins by (file, chunk).
    j = ln.join(chunks, ["file_name", "_chunk"], "inner")
    cin = F.col("_cin")
    inside = F.when(cin, F.col("_inT")).otherwise(F.col("_inF"))
    last_start = F.when(cin, F.col("_lsT")).otherwise(F.col("_lsF"))
    j = j.where(inside | ~F.col("_skip"))
    return j.select("file_name", F.col("byte_offset").alias(order_col),
                    F.coalesce(last_start, F.col("_carry")).alias("record_offset"))


def _skip_expr(header: str | None) -> Column:
    skip = is_blank("value")
    if header is not None:
        skip = skip | (F.regexp_replace("value", "^" + _BOM, "") == F.lit(header))
    return skip


def rebuild_records(lines: DataFrame, header: str | None = None,
                    chunk_bytes: int = DEFAULT_CHUNK_BYTES, order_col: str = "byte_offset",
                    chunk_col: str | None = None) -> DataFrame:
    """Whole CSV records: ``file_name, byte_offset, record, first_line, n_lines``.

    ``byte_offset`` is that of the record's first line, ``record`` its text
    with inner line ends as line feeds, and ``first_line`` the first
    physical line alone.  The line text is attached to the narrow record
    assignment by one join and gathered per record by one grouping; copies of
    a line collapse there.  With another ``order_col`` the record position
    column carries that name (see :func:`record_assignment`).
    """
    assign = record_assignment(lines, header, chunk_bytes, order_col, chunk_col)
    text = lines.select("file_name", order_col, "value")
    tagged = text.join(assign, ["file_name", order_col], "inner")
    grouped = tagged.groupBy("file_name", "record_offset").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct(order_col, "value")))).alias("_parts"))
    return grouped.select(
        "file_name", F.col("record_offset").alias(order_col),
        F.array_join(F.transform("_parts", lambda p: p["value"]), "\n").alias("record"),
        F.col("_parts")[0]["value"].alias("first_line"), F.size("_parts").alias("n_lines"))


def split_record(record: Column) -> Column:
    """Array of the unescaped fields of a CSV record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)

    def field(f: Column) -> Column:
        body = F.substring(f, F.lit(2), F.char_length(f))
        inner = F.when(body.rlike(_CLOSED_BODY), F.substring(body, F.lit(1), F.char_length(body) - 1)
                       ).otherwise(body)
        return F.when(f.startswith(F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, field)


def parse_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``fields`` (the unescaped fields), ``n_fields`` and ``valid_width``.

    ``valid_width`` tells whether the record has exactly one field per
    expected name in ``names`` (the header's fields).
    """
    out = records.withColumn("fields", split_record(F.col("record")))
    out = out.withColumn("n_fields", F.size("fields"))
    out = out.withColumn("valid_width", F.col("n_fields") == F.lit(len(names)))
    return out

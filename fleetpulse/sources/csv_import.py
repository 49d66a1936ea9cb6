"""Import of CSV reading backups delivered as text lines.

Input rows are ``(line_id, file_name, line_no, line)``: one row per line of a
backup file, line 1 being the file's header.  Each data line is split into
fields with a regular expression (double quotes enclose a field, doubled
quotes inside), bound to the columns its own file's header names, and
checked.  Accepted lines become raw readings; the rest come back with a
reason.  Everything is native column expressions: one join of lines to
their file's header, no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.rules import METRICS
from fleetpulse.functions.timeparts import strip_space
from fleetpulse.operators.ordering import dense_position, last_known, previous_value, running_sum
from fleetpulse.session import stored

# Columns a backup must name in its header (exact, case-sensitive).
READING_COLUMNS = ("timestamp", "pressure", "temperature", "flow_rate", "vibration", "humidity", "compressor_status")

# One field after a comma: a double-quoted field with doubled quotes inside and
# nothing after it, or anything up to the next comma.  Possessive repeats keep
# the matcher's stack flat on long quoted fields.  Lines are prefixed with a comma so every
# field, the first and empty ones included, starts with one.
FIELD_REGEX = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'

# A line that ends in a quoted field: complete fields, then a quote that isn't closed.
OPEN_REGEX = r'\A(?:(?:"(?:[^"]++|"")*+"(?=,)|(?!"(?:[^"]++|"")*+\z)[^,]*+),)*+"(?:[^"]++|"")*+\z'

# A decimal number with an optional exponent.
NUMBER_REGEX = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Lines grouped for numbering: per file, this many lines at most per task.
LINE_BLOCK = 1 << 20

# Lines that one record may span.
RECORD_LINES = 1000


def clean_line(c: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), r"\r\z", "")


def split_fields(c: Column) -> Column:
    """CSV fields of a line as an array of strings.

    A quoted field loses its quotes and its doubled quotes become single; an
    unquoted empty field is null, a quoted empty field the empty string.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_REGEX), 1)

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"')
        return F.when(quoted, inner).when(t == "", F.lit(None).cast("string")).otherwise(t)

    return F.transform(tokens, unquote)


def number_value(v: Column) -> Column:
    """The text as a number, null if it isn't one; a null text has none."""
    t = strip_space(v)
    return F.when(t.rlike(NUMBER_REGEX), t.try_cast("double"))


def _metric_ok(v: Column) -> Column:
    t = strip_space(v)
    return v.isNull() | (t == "") | (F.lower(t) == "nan") | number_value(v).isNotNull()


def status_value(v: Column) -> Column:
    d = number_value(v)
    fits = (d == F.floor(d)) & (d >= -2147483648) & (d <= 2147483647)
    return F.when(fits, d.cast("int"))


def _status_ok(v: Column) -> Column:
    return v.isNull() | (strip_space(v) == "") | status_value(v).isNotNull()


def bind_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header fields, their own fields and checks.

    Adds one column per reading field (``_f_<name>``) and ``reason`` (null
    when the line is accepted).  Header lines and empty lines are gone.
    """
    d = lines.withColumn("_text", clean_line(F.col("line")))
    headers = d.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("_text")), lambda h: F.trim(F.coalesce(h, F.lit("")))).alias("header")
    )
    data = d.where((F.col("line_no") > 1) & (F.col("_text") != ""))
    data = data.join(headers, "file_name", "left")
    hdr = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    has_all = F.lit(True)
    for c in READING_COLUMNS:
        has_all = has_all & F.array_contains(hdr, c)
    data = data.withColumn("fields", split_fields(F.col("_text")))
    picked = {
        f"_f_{c}": F.when(has_all, F.try_element_at(F.col("fields"), F.array_position(hdr, c).cast("int")))
        for c in READING_COLUMNS
    }
    data = data.withColumns(picked)
    values_ok = _status_ok(F.col("_f_compressor_status"))
    for m in METRICS:
        values_ok = values_ok & _metric_ok(F.col(f"_f_{m}"))
    reason = (
        F.when(~has_all, "header")
        .when(F.size("fields") != F.size(hdr), "fields")
        .when(~values_ok, "value")
    )
    checked = data.withColumn("reason", reason).drop("header", "fields", "_text")
    # One-row inline: filters on ``reason`` stay above it, so each line is
    # split and checked once rather than again for every filter.
    cols = checked.columns
    return checked.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def import_rejects(lines: DataFrame) -> DataFrame:
    """Lines the import refuses, with the original text and the reason."""
    b = bind_lines(lines)
    return b.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def accepted_readings(lines: DataFrame) -> DataFrame:
    """Accepted lines as readings: file_name, line_no, timestamp text, metrics, status."""
    b = bind_lines(lines).where(F.col("reason").isNull())
    return b.select(
        "file_name",
        "line_no",
        F.col("_f_timestamp").alias("timestamp"),
        *[number_value(F.col(f"_f_{m}")).alias(m) for m in METRICS],
        status_value(F.col("_f_compressor_status")).alias("compressor_status"),
    )


def number_after(df: DataFrame, start_id: int) -> DataFrame:
    """Give rows ids ``start_id + 1, + 2, ...`` in file, then line order.

    Numbering is dense and global but only per-block counts meet in one
    task: a block is a file's run of ``LINE_BLOCK`` lines.
    """
    block = F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(LINE_BLOCK)))
    d = dense_position(df, [], ["file_name", "line_no"], block, out="_rank")
    return d.withColumn("id", (F.lit(start_id) + F.col("_rank")).cast("long")).drop("_rank")


def import_readings(lines: DataFrame, max_raw_id: int) -> DataFrame:
    """Accepted readings numbered after ``max_raw_id`` (the raw table's highest id)."""
    a = number_after(accepted_readings(lines), max_raw_id)
    return a.select("id", "file_name", "line_no", "timestamp", *METRICS, "compressor_status")


def _open_ended(line: Column) -> Column:
    """Whether a line that begins outside of quotes ends inside a quoted field."""
    return line.contains('"') & line.rlike(OPEN_REGEX)


def _record_spans(lines: DataFrame) -> DataFrame:
    """First and last line of each record that spans several lines.

    What a line does to an open quote depends on the lines before it: it may open
    or close one whatever came before, leave it as it is, or turn it around.
    Turns are counted, and the last line with a fixed outcome says where the
    count began.  Only lines with a quote matter, and they are taken in blocks.
    """
    text = clean_line(F.col("line"))
    quoted = lines.where(text.contains('"')).select(
        "file_name",
        "line_no",
        _open_ended(text).cast("int").alias("outside"),
        _open_ended(F.concat(F.lit('"'), text)).cast("int").alias("inside"),
    )
    series = (["file_name"], ["line_no"])
    block = F.floor(F.col("line_no") / F.lit(LINE_BLOCK))
    turned = F.col("turns") % 2
    d = quoted.withColumn("turn", F.expr("int(outside > inside)"))
    d = running_sum(d, *series, "turn", block, "turns")
    d = d.withColumn("fixed", F.when(F.col("outside") == F.col("inside"), F.col("outside").bitwiseXOR(turned)))
    d = last_known(d, *series, "fixed", block, "since")
    d = d.withColumn("open", F.coalesce("since", F.lit(0)).bitwiseXOR(turned))
    d = previous_value(d, *series, "open", block, "was_open")
    d = d.withColumn("begins", F.when(F.coalesce("was_open", F.lit(0)) == 0, F.col("line_no")))
    d = last_known(d, *series, "begins", block, "first")
    spans = d.where("was_open = 1").groupBy("file_name", "first").agg(
        F.max("line_no").alias("last"), F.max_by("open", "line_no").alias("open")
    )
    return spans.where((F.col("open") == 0) & (F.col("last") - F.col("first") < RECORD_LINES)).drop("open")


def join_records(lines: DataFrame) -> DataFrame:
    """Join lines that a quoted line break has cut: (file_name, line_no of the first, line).

    A quote that isn't closed within ``RECORD_LINES`` lines is text, so that a stray
    one doesn't swallow what follows.
    """
    spans = stored(_record_spans(lines), "record-spans")
    if spans.isEmpty():
        return lines
    parts = spans.select("file_name", "first", F.explode(F.sequence("first", "last")).alias("line_no"))
    marked = lines.join(parts, ["file_name", "line_no"], "left")
    part = F.struct("line_no", "line")
    whole = marked.where("first IS NOT NULL").groupBy("file_name", F.col("first").alias("line_no")).agg(
        F.array_join(F.array_sort(F.collect_list(part))["line"], "\n").alias("line")
    )
    return marked.where("first IS NULL").drop("first").unionByName(whole)


def read_text_lines(spark: SparkSession, path: str, with_line_id: bool = True) -> DataFrame:
    """Read CSV text files as ``(line_id, file_name, line_no, line)`` rows, one per record.

    Files are split across tasks as usual, and their lines are stored once with
    their places.  A line's number is its place in its split plus the lines of the
    file's earlier splits; one row per split is sent to the tasks, and the lines
    aren't sorted.  A record whose quoted fields hold line breaks is one row with the
    number of its first line.  ``line_id`` numbers all rows in file and line
    order; the import does not need it, so ``with_line_id=False`` skips that
    numbering and returns ``(file_name, line_no, line)``.
    """
    d = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    d = stored(d, "text-lines")
    splits = d.groupBy("file_name", "_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    offsets = splits.select("file_name", "_start", (before - F.col("_first") + 1).alias("_offset"))
    d = d.join(F.broadcast(offsets), ["file_name", "_start"]).withColumn("line_no", F.col("_seq") + F.col("_offset"))
    d = join_records(d.select("file_name", F.col("line_no").cast("int"), "line"))
    d = d.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    if not with_line_id:
        return d.select("file_name", "line_no", "line")
    block = F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(LINE_BLOCK)))
    d = dense_position(d, [], ["file_name", "line_no"], block, out="line_id")
    return d.select("line_id", "file_name", "line_no", "line")

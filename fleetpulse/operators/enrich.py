"""Cleaning and enrichment of raw readings, and the enrichment cursor.

Raw readings carry their time as text.  Enrichment parses it (dropping rows
whose text is not a full ISO-8601 timestamp), turns NaN into NULL and adds the
UTC hour and date, a pressure class and a flow flag.  Everything here is a
narrow projection or filter: no shuffle, so it runs inside one scan stage and
the filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import rules
from fleetpulse.functions.timeparts import parse_timestamp, parse_timestamp_strict
from fleetpulse.functions.rules import METRICS, nan_to_null
from fleetpulse.operators.ordering import id_block, top_n_by_id
from fleetpulse.session import stored

# Ids per block when the raw and the processed table are compared.
MISSED_BLOCK_WIDTH = 1 << 16

PROCESSED_COLUMNS = (
    "id",
    "device_id",
    "timestamp",
    *METRICS,
    "compressor_status",
    "pressure_status",
    "flow_ok",
    "hour",
    "event_date",
)


def parse_timestamps(raw: DataFrame, strict: bool = False) -> DataFrame:
    """id, parsed (UTC instant or null) and valid, one row per raw row.

    ``strict=True`` fails the job on the first invalid text instead.
    """
    parse = parse_timestamp_strict if strict else parse_timestamp
    return raw.select("id", parse("timestamp").alias("parsed")).withColumn(
        "valid", F.col("parsed").isNotNull()
    )


def with_parsed_time(raw: DataFrame, out: str = "ts", source: str = "timestamp") -> DataFrame:
    """Add the parsed instant as ``out`` and keep only rows where it is valid.

    The parse is produced by a one-element ``explode``: a filter on a
    generated column stays above the generator, so the text is parsed once
    per row instead of once in the filter and again in the projection.
    """
    cols = [c for c in raw.columns if c != out]
    parsed = raw.select(*cols, F.explode(F.array(parse_timestamp(source))).alias(out))
    return parsed.where(F.col(out).isNotNull())


def clean_metrics(df: DataFrame) -> DataFrame:
    """NaN to NULL in every metric, so comparisons and means skip them."""
    return df.withColumns({m: nan_to_null(m) for m in METRICS if m in df.columns})


def analyzer_view(raw: DataFrame) -> DataFrame:
    """Raw readings with a valid time as ``ts`` (UTC) and NaN as NULL.

    The analyzer's reports group raw readings by UTC clock parts; rows whose
    time text is not valid are left out.
    """
    return clean_metrics(with_parsed_time(raw))


def enrich_readings(raw: DataFrame) -> DataFrame:
    """Raw schema to processed schema.

    Parse the time, drop invalid times, NaN to NULL, add the UTC hour and
    date, the pressure class and the flow flag.  Late and repeated readings
    stay.
    """
    d = clean_metrics(with_parsed_time(raw, out="_ts").drop("timestamp").withColumnRenamed("_ts", "timestamp"))
    d = d.withColumns(
        {
            "pressure_status": rules.classify_pressure("pressure"),
            "flow_ok": rules.flow_flag("flow_rate"),
            "hour": F.hour("timestamp").cast("int"),
            "event_date": F.to_date("timestamp"),
        }
    )
    return d.select(*PROCESSED_COLUMNS)


def clamp_readings(raw: DataFrame, bounds=rules.CLAMP_BOUNDS, precision=rules.PRECISION) -> DataFrame:
    """Bound metrics to their physical ranges, then round to recorded precision.

    Rounding is half to even.  NULL and NaN become NULL, never a bound.
    """
    cols = {m: rules.round_half_even(rules.clamp(m, *bounds[m]), precision[m]) for m in METRICS}
    return raw.select("id", "device_id", *[cols[m].alias(m) for m in METRICS])


def high_water_mark(processed: DataFrame) -> DataFrame:
    """One row: the highest processed id, 0 when the table is empty."""
    return processed.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"))


def mark_value(processed: DataFrame) -> int:
    """The high-water mark as a Python int (one scalar through the driver).

    Used as a literal so ``id > mark`` is pushed into the Parquet scan.
    """
    return int(high_water_mark(processed).first()["max_id"])


def unprocessed_readings(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Raw readings above the processed table's highest id.

    Not an anti join: raw rows below the mark that were never processed are
    not revisited, exactly like an incremental cursor.
    """
    return raw.where(F.col("id") > F.lit(mark_value(processed)))


def missed_readings(raw: DataFrame, processed: DataFrame, block_width: int = MISSED_BLOCK_WIDTH) -> DataFrame:
    """Raw readings with a valid time, at or below the highest processed id, that were never processed.

    They came late or under ids that the cursor had already passed.  Ids are
    first compared by blocks of ``block_width``: where both tables hold the
    same ids, by count and checksum, nothing is looked up.  Only the readings
    of the other blocks are joined.
    """
    block = id_block("id", block_width).alias("_block")
    passed = raw.where(F.col("id") <= F.lit(mark_value(processed)))
    ids = F.struct(F.count(F.lit(1)), F.sum(F.hash("id").cast("long")), F.bit_xor(F.xxhash64("id")))
    ours = with_parsed_time(passed.select("id", "timestamp")).groupBy(block).agg(ids.alias("_ours"))
    theirs = processed.groupBy(block).agg(ids.alias("_theirs"))
    differing = ours.join(theirs, "_block", "left").where(~F.col("_ours").eqNullSafe(F.col("_theirs")))
    differing = stored(differing.select("_block"), "differing-blocks")

    def of_differing(df: DataFrame) -> DataFrame:
        return df.withColumn("_block", block).join(differing, "_block", "left_semi").drop("_block")

    known = of_differing(processed.select("id"))
    return with_parsed_time(of_differing(passed)).drop("ts").join(known, "id", "left_anti")


def first_valid(pending: DataFrame, limit: int | None = 50_000) -> DataFrame:
    """The ``limit`` lowest-id rows with a valid time (all with ``limit=None``).

    Invalid times are removed before the limit, so they can never stall a
    cursor.  The limit selects whole id blocks from per-block counts, so no
    task gathers ``limit`` rows from every input partition.
    """
    valid = with_parsed_time(pending).drop("ts")
    if limit is None:
        return valid
    return top_n_by_id(valid, [], limit, descending=False).drop("rank")


def next_batch(raw: DataFrame, processed: DataFrame, limit: int | None = 50_000) -> DataFrame:
    """The next enrichment batch: the lowest pending ids with a valid time.

    ``limit=None`` takes every pending row (a backfill).
    """
    return first_valid(unprocessed_readings(raw, processed), limit)

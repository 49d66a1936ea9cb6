"""Alert levels, grading rules and value cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five metrics of a reading, in report order.
METRICS = ("pressure", "temperature", "flow_rate", "vibration", "humidity")

# Alert rules: metric -> (direction, limit, message).  Comparisons are strict.
ALERT_RULES = {
    "pressure": (">", 200.0, "ALERT: Pressure too high!"),
    "temperature": (">", 55.0, "ALERT: Overheating detected!"),
    "vibration": (">", 10.0, "ALERT: Abnormal vibration!"),
    "flow_rate": ("<", 30.0, "ALERT: Flow too low!"),
    "humidity": (">", 70.0, "ALERT: High humidity!"),
}

# Warning levels of the dashboard, strictly above; flow rate has none.
WARNING_LEVELS = {"pressure": 120.0, "temperature": 45.0, "vibration": 7.0, "humidity": 60.0}

# Z-score limits of the anomaly detector: flagged when |z| exceeds the limit.
ZSCORE_LIMITS = {"pressure": 2.5, "temperature": 1.0, "flow_rate": 2.0, "vibration": 2.0, "humidity": 0.1}

# Readings have one or two decimals, so a z exactly on a limit happens; floating
# point puts it a few ulps either side.  Within this margin it counts as on
# the limit, which does not exceed it.
ZSCORE_TIE = 1e-12

# Pressure classes and the flow flag of enrichment.
PRESSURE_LOW = 100.0
PRESSURE_HIGH = 180.0
FLOW_MINIMUM = 50.0

# What sensors report when they fail.
SENSOR_ERRORS = (-999.0, 9999.9)

# Physical ranges of cleaned readings (None: unbounded) and recorded precision.
CLAMP_BOUNDS = {
    "pressure": (0.0, 250.0),
    "temperature": (None, None),
    "flow_rate": (0.0, None),
    "vibration": (None, None),
    "humidity": (0.0, 100.0),
}
PRECISION = {"pressure": 1, "temperature": 1, "flow_rate": 1, "vibration": 2, "humidity": 1}

# Hysteresis of the compressor: on below, off above, hold in between.
HYSTERESIS_ON_BELOW = 100.0
HYSTERESIS_OFF_ABOVE = 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN compares true with '>' in Spark, so it is turned into NULL first."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def classify_pressure(c, low: float = PRESSURE_LOW, high: float = PRESSURE_HIGH) -> Column:
    """LOW below ``low``, HIGH above ``high``, else NORMAL (a missing value too)."""
    p = nan_to_null(c)
    return F.when(p < low, "LOW").when(p > high, "HIGH").otherwise("NORMAL")


def flow_flag(c, minimum: float = FLOW_MINIMUM) -> Column:
    """1 when flow is at least ``minimum``, else 0 (a missing value too)."""
    return F.when(nan_to_null(c) >= minimum, 1).otherwise(0).cast("int")


def breach(metric: str, c=None, rules=ALERT_RULES) -> Column:
    """True when the value breaks the metric's alert rule; null never does."""
    direction, limit, _ = rules[metric]
    v = nan_to_null(c if c is not None else metric)
    hit = v > limit if direction == ">" else v < limit
    return F.coalesce(hit, F.lit(False))


def severity(metric: str, c=None, rules=ALERT_RULES, warnings=WARNING_LEVELS) -> Column:
    """ALERT, WARNING or OK; a missing value grades OK."""
    v = nan_to_null(c if c is not None else metric)
    graded = F.when(breach(metric, v, rules), "ALERT")
    if metric in warnings:
        graded = graded.when(v > warnings[metric], "WARNING")
    return graded.otherwise("OK")


def state_label(c) -> Column:
    """'ON' for status 1, 'OFF' for anything else, null included."""
    return F.when(_col(c) == 1, "ON").otherwise("OFF")


def clamp(c, lo=None, hi=None) -> Column:
    """Bound a value; null stays null rather than becoming a bound."""
    v = nan_to_null(c)
    out = v
    if lo is not None and hi is not None:
        out = F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
    elif lo is not None:
        out = F.when(v < lo, F.lit(lo)).otherwise(v)
    elif hi is not None:
        out = F.when(v > hi, F.lit(hi)).otherwise(v)
    return out


def round_half_even(c, digits: int) -> Column:
    return F.bround(_col(c), digits)


def transition_label(c) -> Column:
    """'Turned ON' for 1, 'Turned OFF' for 0, null otherwise."""
    return F.when(_col(c) == 1, "Turned ON").when(_col(c) == 0, "Turned OFF")

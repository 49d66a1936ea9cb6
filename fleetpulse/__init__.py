"""fleetpulse: Spark-native analytics for industrial compressor telemetry.

Readings of five metrics (pressure, temperature, flow rate, vibration,
humidity) and an on/off state arrive per device.  The package cleans and
enriches them, rolls them up by time under several clocks, tracks on/off
transitions and hysteresis, grades values against alert levels, scores
z-score anomalies and writes CSV reports, in batch and as Structured
Streaming jobs.  Every operator is a DataFrame -> DataFrame function; the
``plans`` package wires them to tables on disk.
"""

from fleetpulse.functions.rules import METRICS

__all__ = ["METRICS"]

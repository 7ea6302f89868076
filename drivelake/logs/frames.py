"""Decode raw CAN bus frames, including OBD-II replies, using a table of signal definitions.

The definitions are a stored table, so Spark knows their size and broadcasts them as long as they are small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from drivelake.functions.bits import bit_field, byte_at, field_fits

MAX_PAYLOAD_BYTES = 8

_OBD_POSITIVE_RESPONSE = 0x41
_FIELD_COLUMNS = (
    "signal",
    "start_bit",
    "bit_length",
    "big_endian",
    "is_signed",
    "factor",
    "bias",
)


def _field_fits_payload() -> Column:
    return field_fits("payload", "start_bit", "bit_length")


def _with_decoded_value(fields: DataFrame) -> DataFrame:
    raw = when(
        _field_fits_payload(),
        bit_field("payload", "start_bit", "bit_length", "big_endian", "is_signed"),
    )
    return fields.withColumn("raw", raw).withColumn(
        "value", expr("raw * factor + bias")
    )


def _rejection_reason() -> Column:
    return expr(
        f"""
        CASE WHEN ts IS NULL OR vehicle_id IS NULL THEN 'no_key' WHEN payload IS NULL THEN 'no_payload'
             WHEN NOT length(payload) <=> dlc OR dlc > {MAX_PAYLOAD_BYTES} THEN 'wrong_length' END"""
    )


def decode_frames(frames: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one reading per signal in each valid frame, with its ``raw`` integer and physical ``value``."""
    matched = (
        frames.filter(_rejection_reason().isNull())
        .join(definitions.filter("pid IS NULL"), "can_id")
        .filter(_field_fits_payload())
    )
    return _with_decoded_value(matched).select(
        "ts", "vehicle_id", "signal", "raw", "value"
    )


def find_undecodable_frames(frames: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return rejected frames with a ``reason``: ``no_key``, ``no_payload``, ``wrong_length`` or ``unknown_id``."""
    flagged = frames.join(
        definitions.selectExpr("can_id", "true AS known").distinct(), "can_id", "left"
    )
    reason = coalesce(_rejection_reason(), expr("IF(known, NULL, 'unknown_id')"))
    return flagged.select(*frames.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def decode_obd_replies(frames: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per frame with a diagnostic CAN ID, with its ``status`` and, if known, PID, signal and value.

    The status is ``malformed``, ``refused``, ``unknown_pid``, ``short`` or ``ok``.
    """
    obd_definitions = definitions.filter("pid IS NOT NULL")
    pid_fields = obd_definitions.groupBy("can_id", "pid").agg(
        F.min(struct(*_FIELD_COLUMNS)).alias("field")
    )
    well_formed = expr(
        f"coalesce(length(payload) = dlc AND dlc BETWEEN 3 AND {MAX_PAYLOAD_BYTES}, false)"
    )
    pid = when(
        well_formed & (byte_at("payload", 1) == _OBD_POSITIVE_RESPONSE),
        byte_at("payload", 2),
    )
    replies = frames.join(obd_definitions, "can_id", "semi").withColumn("pid", pid)
    status = (
        when(~well_formed, "malformed")
        .when(col("pid").isNull(), "refused")
        .when(col("signal").isNull(), "unknown_pid")
        .when(~_field_fits_payload(), "short")
        .otherwise("ok")
    )
    replies_with_fields = replies.join(
        pid_fields.select("can_id", "pid", "field.*"), ["can_id", "pid"], "left"
    )
    return _with_decoded_value(replies_with_fields).select(
        "ts", "vehicle_id", status.alias("status"), "pid", "signal", "value"
    )

"""Jobs that write a cleaned copy of a log and quarantine the rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from drivelake.analytics.quality import FIX_FAULTS, find_faulty_fixes, flag_jumps
from drivelake.functions.telemetry import has_key
from drivelake.logs import frames
from drivelake.logs.versions import get_latest_versions
from drivelake.schemas import CAN_COLUMNS
from drivelake.session import as_scratch_table, run_concurrently
from drivelake.sources.store import Store


def _save_with_quarantine(
    store: Store, table_name: str, valid_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    run_concurrently(
        store.spark,
        lambda: store[table_name].replace(valid_df),
        lambda: store.quarantine(table_name).replace(rejected_df),
    )
    return store[table_name].read()


def compact_can_log(store: Store, can: DataFrame) -> DataFrame:
    """Deduplicate the CAN log to the latest value per vehicle, signal and timestamp, with a ``versions`` count."""
    has_full_key = has_key() & col("signal").isNotNull()
    latest_df = get_latest_versions(
        can.filter(has_full_key),
        ["vehicle_id", "signal"],
        ["value"],
        count("*").alias("versions"),
    )
    return _save_with_quarantine(
        store,
        "can_log_compacted",
        latest_df.select(
            "vehicle_id", "signal", "ts", "value", "loaded_at", "versions"
        ),
        can.filter(~has_full_key).withColumn("reason", lit("no_key")),
    )


def clean_gps_log(store: Store, gps: DataFrame) -> DataFrame:
    """Write valid GPS fixes to ``gps_log_clean``. Return per-vehicle counts of good rows and of each fault type."""
    flagged_df = as_scratch_table(flag_jumps(gps))
    valid_df = flagged_df.filter("NOT is_jump").drop("is_jump")
    clean_df = _save_with_quarantine(
        store, "gps_log_clean", valid_df, find_faulty_fixes(gps, flagged_df)
    )
    quarantined_df = store.quarantine("gps_log_clean").read()
    reasons_df = quarantined_df.select("vehicle_id", "reason").union(
        clean_df.selectExpr("vehicle_id", "'good'")
    )
    count_exprs = (
        expr(f"count_if(reason = '{reason}') AS {reason}")
        for reason in (*FIX_FAULTS, "good")
    )
    return reasons_df.groupBy("vehicle_id").agg(
        count("*").alias("total_rows"), *count_exprs
    )


def decode_frames(
    store: Store, raw_frames: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Decode raw bus frames into signal readings and write them to ``decoded_log``."""
    readings = frames.decode_frames(raw_frames, definitions)
    return _save_with_quarantine(
        store,
        "decoded_log",
        readings,
        frames.find_undecodable_frames(raw_frames, definitions),
    )


def decode_obd_replies(
    store: Store, raw_frames: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Write successful diagnostic replies to ``obd_log``. Return all replies with their status."""
    replies = frames.decode_obd_replies(raw_frames, definitions)
    store["obd_log"].replace(replies.filter("status = 'ok'").select(*CAN_COLUMNS))
    return replies

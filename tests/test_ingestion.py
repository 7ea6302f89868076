"""Test ingestion of recorder files. All files are synthetic, and some are deliberately corrupted."""

from dataclasses import replace

import pytest

from drivelake.plans import cleaning
from drivelake.session import checkpointed
from drivelake.sources.dataset import read_table
from tests.support import assert_same_rows, at, collect_tuples

CAN_FILE = "center,left,right,steering,throttle,brake,speed\n" + "".join(
    f"c,l,r,{n},0.4,0,{10 + n}\n" for n in range(20)
)
GPS_FILE = "latitude,longitude,speed,heading\n" + "".join(
    f"35.68,139.76,30,{15 * n}\n" for n in range(20)
)


def test_cleaning_jobs_account_for_every_row(spark, store, awkward_dir):
    can, gps, frames, definitions = (
        read_table(spark, awkward_dir, name)
        for name in ("can_log", "gps_log", "can_frames", "signal_defs")
    )
    compacted = cleaning.compact_can_log(store, can)
    quarantined_count = store.quarantine("can_log_compacted").read().count()
    assert (
        compacted.selectExpr("sum(versions)").first()[0] + quarantined_count
        == can.count()
    )
    cleaning.clean_gps_log(store, gps)
    assert_same_rows(
        store["gps_log_clean"]
        .read()
        .union(store.quarantine("gps_log_clean").read().drop("reason")),
        gps,
    )
    cleaning.decode_frames(store, frames, definitions)
    reasons = collect_tuples(
        store.quarantine("decoded_log").read().select("reason").distinct()
    )
    assert reasons == [("no_key",), ("no_payload",), ("unknown_id",), ("wrong_length",)]

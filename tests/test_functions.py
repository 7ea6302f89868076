import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from drivelake.functions import geo, numeric, time
from drivelake.functions.bits import bit_field
from drivelake.functions.vectors import cosine_similarity, vector_status
from tests.support import make_df


def evaluate(spark, schema, rows, column) -> list:
    return make_df(spark, schema, rows).select(column).toArrow()[0].to_pylist()


def test_epoch_second_floors_and_ignores_session_time_zone(spark):
    times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1970, 1, 1),
        None,
    ]
    assert evaluate(spark, "ts TIMESTAMP_NTZ", zip(times), time.epoch_second()) == [
        1710037800,
        -1,
        0,
        None,
    ]


def test_event_time_round_trips_and_is_after_initial_watermark(spark):
    times = [
        datetime(1900, 1, 1, 0, 0, 0, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 0, 999999),
    ]
    events = make_df(spark, "ts TIMESTAMP_NTZ", zip(times)).select(
        time.event_time(time.epoch_micros()).alias("event")
    )
    restored = events.filter("unix_micros(event) > 0").select(
        time.from_event_time("event")
    )
    assert restored.toArrow()[0].to_pylist() == times


def test_parse_iso_time_drops_time_zone_and_returns_null_for_invalid_input(spark):
    suffixes = ("+09:00[Asia/Tokyo]", " JST", "+09:00:00")
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10T02:30:00+09:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00.25Z": datetime(2024, 3, 10, 2, 30, 0, 250000),
        **{
            f"2024-03-10{zone}": datetime(2024, 3, 10)
            for zone in ("Z", "+09:00", "T00:00:00 Asia/Tokyo")
        },
        **{
            f"2024-03-10T10:00:00{zone}": datetime(2024, 3, 10, 10) for zone in suffixes
        },
        **dict.fromkeys(["2024-03-10 10:00:00 PM", "2024-03-10T", "2024-03-10 or so"]),
        **dict.fromkeys(
            [
                "2024",
                "2024-3-1",
                "2024-02-30",
                "2024-03-10T02:30",
                "2024-03-10T25:00:00",
                "now",
                "",
            ]
        ),
    }
    assert evaluate(
        spark, "text STRING", zip(cases), time.parse_iso_time(col("text"))
    ) == list(cases.values())


@pytest.mark.parametrize("places", [1, 2, 6])
def test_format_fixed_point_matches_python_formatting(spark, places):
    rng = random.Random(places)
    ties = [
        round((rng.randrange(-99999, 99999) + 0.5) / 10**places, 9) for _ in range(2000)
    ]
    values = [
        0.125,
        2.675,
        1.005,
        -0.001,
        1234.5,
        0.05,
        0.005,
        5e-7,
        1e12,
        math.inf,
        -math.inf,
        math.nan,
        *ties,
    ]
    values += [
        2.0**64,
        -1e23,
        3.4028234663852886e38,
        1.7976931348623157e308,
        2.0**53 - 1,
        99999999.9999999,
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**exponent
        for exponent in range(7, 60)
        for _ in range(5)
    ]
    formatted = evaluate(
        spark, "x DOUBLE", zip(values), numeric.format_fixed_point(col("x"), places)
    )
    assert formatted == [f"{value:.{places}f}" for value in values]


def test_format_fixed_point_ignores_floating_point_noise(spark):
    values = [-1e-13, -0.0, 0.125 + 1e-13, None]
    assert evaluate(
        spark, "x DOUBLE", zip(values), numeric.format_fixed_point(col("x"), 2)
    ) == ["0.00", "0.00", "0.12", "nan"]


def test_great_circle_distance_handles_antimeridian_poles_and_nulls(spark):
    rows = [(0.0, 179.5, 0.0, -179.5), (90.0, 0.0, -90.0, 0.0), (1.0, 1.0, None, 1.0)]
    distances = evaluate(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        rows,
        geo.great_circle_m("a", "b", "c", "d"),
    )
    assert distances == [
        pytest.approx(111194.93),
        pytest.approx(math.pi * 6371000),
        None,
    ]


def test_bit_field_matches_python_integer_arithmetic(spark):
    rng, rows, expected = random.Random(0), [], []
    for _ in range(1000):
        payload = rng.randbytes(8)
        bits = rng.randint(1, 32)
        big_endian = rng.random() < 0.5
        signed = rng.random() < 0.5
        start = rng.randint(0, 64 - bits)
        word = int.from_bytes(payload, "big" if big_endian else "little")
        raw = (word >> (64 - start - bits if big_endian else start)) % (1 << bits)
        rows.append((payload, start, bits, big_endian, signed))
        expected.append(raw - (1 << bits) if signed and raw >> (bits - 1) else raw)
    schema = "payload BINARY, start INT, bits INT, big BOOLEAN, signed BOOLEAN"
    assert (
        evaluate(
            spark, schema, rows, bit_field("payload", "start", "bits", "big", "signed")
        )
        == expected
    )


def test_vector_status(spark):
    vectors = [
        None,
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [0.0, -math.inf],
        [0.0, -0.0],
        [0.0, -1e-30],
    ]
    statuses = [
        "missing",
        "wrong_length",
        "not_finite",
        "not_finite",
        "not_finite",
        "zero",
        "ok",
    ]
    assert (
        evaluate(spark, "vector ARRAY<FLOAT>", zip(vectors), vector_status(size=2))
        == statuses
    )


def test_cosine_similarity(spark):
    rows = [
        ([2.0, 0.0], other)
        for other in (
            [1.0, 0.0],
            [0.0, 1.0],
            [-3.0, 4.0],
            [0.0, 0.0],
            [1.0, 0.0, 0.0],
            None,
        )
    ]
    cosines = evaluate(
        spark,
        "a ARRAY<FLOAT>, b ARRAY<FLOAT>",
        rows,
        cosine_similarity("a", "b", size=2),
    )
    assert cosines == [1.0, 0.0, -0.6, None, None, None]

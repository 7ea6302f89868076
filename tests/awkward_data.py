"""A small synthetic dataset that covers the edge cases of the jobs.

Drives cross hour boundaries, midnight, the Unix epoch, a daylight-saving gap, the antimeridian and the pole.
Rows include missing and infinite values, duplicates, corrections and late arrivals, and the recorder files
are deliberately corrupted.
"""

import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from drivelake.schemas import SCHEMAS
from tests.support import make_arrow_table

NAN, INF = math.nan, math.inf
SPECIAL_CHARS_VEHICLE = "a/b~c=d+e%20*'試"
DAY = datetime(2024, 3, 10)
VEHICLES = [None, "", "car", "car ", SPECIAL_CHARS_VEHICLE, "old", "x' OR 'a'='a"]
TEXTS = [
    "Fast road 80",
    "slow JAM, slow",
    "road_jam-80",
    "停車",
    "",
    None,
    "\u0130 \u212a \u017f road",
]

# Vehicle, start time, duration in seconds, GPS fixes per second, latitude and longitude.
DRIVES = [
    ("car", datetime(2024, 3, 3, 23, 57, 7, 250000), 400, 1, 35.68, 139.76),
    ("car", datetime(2024, 3, 4, 0, 8, 46, 250000), 130, 1, 35.70, 139.78),
    ("car", datetime(2024, 3, 10, 1, 58, 30), 800, 1, 35.68, 139.76),
    ("Car", datetime(2024, 3, 10, 1, 58, 30), 300, 1, 35.6801, 139.7601),
    ("car ", datetime(2024, 3, 15, 23, 56, 1, 999999), 500, 2, -16.5, 179.9995),
    ("", datetime(2024, 3, 15, 23, 56), 320, 1, -16.5, -179.9999),
    (SPECIAL_CHARS_VEHICLE, datetime(2024, 3, 21, 5, 59), 200, 10, 89.9999, 10.0),
    ("polar", datetime(2024, 3, 21, 5, 59), 70, 1, 89.9999, -170.0),
    ("old", datetime(1969, 12, 31, 23, 58, 0, 500000), 260, 1, -0.0004, -0.0004),
    ("short", datetime(2024, 3, 22), 60, 1, 10.0, 10.0),
]


def _simulate_drive(rng: random.Random, vehicle, start, duration_s, rate_hz, lat, lon):
    speed, heading = 0.0, 350.0
    for step in range(-3 * rate_hz, duration_s * rate_hz):
        second = step / rate_hz
        ts = start + timedelta(seconds=second)
        is_stopping = second % 90 < 25 or 170 <= second < 260
        throttle = round(rng.random(), 2)
        brake = round(rng.random(), 2) if rng.random() < 0.2 else 0.0
        speed = round(
            max(
                0.0,
                (
                    speed - 14 / rate_hz
                    if is_stopping
                    else speed + (3 * throttle - 9 * brake) / rate_hz
                ),
            ),
            2,
        )
        heading = (heading + rng.uniform(-3, 4)) % 360
        lat -= speed / rate_hz * 2e-6
        lon = (lon + speed / rate_hz * 1e-6 + 180) % 360 - 180
        if step >= 0 and not (
            100 < second < 110 or 130 < second < 142 or 420 <= second < 560
        ):
            yield "gps", (
                ts,
                vehicle,
                round(lat, 6),
                round(lon, 6),
                speed,
                round(heading, 1),
            )
        steering = 7.5 if 60 < second < 125 else round(rng.gauss(0, 20), 1)
        signals = {
            "speed": speed,
            "throttle": throttle,
            "brake": brake,
            "steering": steering,
            "engine_rpm": 800.1,
            "Speed": NAN,
        }
        for signal, value in signals.items():
            if not (signal == "brake" and 86 < second < 96 or 600 <= second < 730):
                yield "can", (
                    ts + timedelta(seconds=2 if vehicle == "Car" else 0.1),
                    vehicle,
                    signal,
                    value,
                )


def _inject_faults(rng: random.Random, row: tuple):
    """Yield the row with an ingestion time, randomly corrupting, delaying, duplicating or correcting it."""
    loaded_at = row[0] + timedelta(
        seconds=rng.choices([2, 20, 3600, 3601, -5, 900_000], [60, 30, 1, 1, 1, 2])[0]
    )
    values = list(row)
    if rng.random() < 0.04:
        index = rng.randrange(len(row))
        bad_values = (
            [None, NAN, None, NAN, 0.0, -1.0, 655.35, INF, -INF]
            if isinstance(row[index], float)
            else [None]
        )
        values[index] = rng.choice(bad_values)
    if len(row) == 6 and rng.random() < 0.005:
        values[2:4] = 0.0, 0.0
    yield from [(*values, loaded_at)] * rng.choices([1, 2, 60], [400, 12, 0.3])[0]
    if rng.random() < 0.02:
        yield (
            *row[:-1],
            row[-1] + rng.choice([0, 1]),
            loaded_at + timedelta(seconds=rng.choice([0, 5, 2_000_000])),
        )


def _make_uploads(rng: random.Random) -> list[tuple]:
    def make_csv_body(columns: int, num_rows: int, newline: str = "\n") -> str:
        return newline.join(
            ",".join(f"{rng.uniform(0, 80):.2f}" for _ in range(columns))
            for _ in range(num_rows)
        )

    start = DRIVES[0][1]
    files = [
        ("car", "gps.csv", start, "lat,lon,speed,heading\n" + make_csv_body(4, 200)),
        (
            "car",
            "gps.csv",
            start + timedelta(seconds=150),
            "lon,Latitude,spd\r\n" + make_csv_body(3, 90, "\r\n") + "\r\n",
        ),
        (
            "car",
            "can.csv",
            start,
            "note,steering,throttle,brake,speed\n" + make_csv_body(5, 2500),
        ),
        (
            SPECIAL_CHARS_VEHICLE,
            "gps.csv",
            datetime(2024, 3, 10, 1, 59),
            "\ufeff\n  \nlat,latitude,Speed,speed\n,35,1,2\n\n" + make_csv_body(4, 130),
        ),
        (
            SPECIAL_CHARS_VEHICLE * 5,
            "can.csv",
            start,
            'speed,"brake",speed,x\n 1e2 ,"+.5",9,"a,""b"", c"\nNA,N/A\n5.\n,,,\nnull,NaN,x',
        ),
        ("", "gps.csv", None, "LAT, lon,other\n" + make_csv_body(3, 70)),
        (None, "can.csv", None, "brake\n0.1\n0.2\n"),
        ("bad", "can.csv", start, "speed,brake\n1,2\n1d,2\nInfinity,0x1\n1,2,3\n"),
        ("bad", "gps.csv", start, 'lat,lon\n1,2\n"1,5",2\n'),
        ("bad", "gps.csv", start, "a,b\n1,2\n1,2,\n"),
        ("none", "can.csv", start, "a,b\n1,2\n"),
        ("none", "can.csv", start, "speed\n"),
        ("none", "can.csv", start, ""),
        ("none", "gps.csv", start, None),
        ("none", "gps.csv", start, " \r\n\n"),
        ("other", "GPS.CSV", start, "lat\n1\n"),
        ("other", "old~can.csv", start, "speed\n1\n"),
        ("other", "../can.csv.gz", start, "speed\n1\n"),
    ]
    return [
        (upload_id, *file[:3], datetime(2024, 4, 1 + upload_id % 2), file[3])
        for upload_id, file in enumerate(files + files[:1])
    ]


def to_parquet_bytes(**columns) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def _make_chunk_files() -> list[tuple]:
    timestamps = [datetime(2023, 3, 12, 2, 30, second) for second in range(3)]
    can_columns = {
        "can_throttle_mean": [0.125] * 3,
        "can_engine_rpm_mean": [NAN] * 3,
        "can_brake_std": [1.0] * 3,
    }
    gps_columns = {
        "lat": [1.0, 2.0, 4.0],
        "lon": [5.0, None, 5.5],
        "speed": [1.0, NAN, 3.0],
        "heading": [350.0, 10.0, None],
    }
    valid_parquet = to_parquet_bytes(**can_columns, ts=timestamps, **gps_columns)
    files = [
        ("car", "chunk_0.parquet", valid_parquet),
        (SPECIAL_CHARS_VEHICLE, "chunk_007.parquet", to_parquet_bytes(ts=timestamps)),
        (None, "chunk_0.parquet", to_parquet_bytes(speed=[7], lat=[1.5])),
        ("car", "chunk_1.parquet", valid_parquet[:200]),
        ("car", "chunk_2.parquet", to_parquet_bytes(speed=pa.array([], pa.float64()))),
        ("car", "chunk_1234567890.parquet", valid_parquet),
        ("car", "chunk_3.parquet.tmp", valid_parquet),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _make_vectors(rng: random.Random, count: int) -> list:
    """Return each kind of invalid vector, then ``count`` clustered vectors, then three duplicates of the first valid one."""
    centroids = [
        [math.sin(dim * frequency) for dim in range(384)] for frequency in (1, 2, 3, 4)
    ]
    valid = [
        [x + rng.gauss(0, 0.3) for x in rng.choice(centroids)] for _ in range(count)
    ]
    non_finite = [[bad_value, *valid[0][1:]] for bad_value in (NAN, None, -INF)]
    return [None, [], [1.0] * 383, [0.0] * 384, *non_finite, *valid, *[valid[0]] * 3]


def _make_archived_chunk(rng: random.Random, index: int, vector) -> tuple:
    speed = rng.choice([None, NAN, 19.9, 20.0, 70.0, 70.0])
    size = rng.choice([None, 29, 30, 60, 60])
    time_range = rng.choice([None, DAY, DAY]), DAY + timedelta(
        seconds=rng.choice([-1, 0, 59.9, 60])
    )
    base_fields = 1000 - index, f"chunk_{index}.parquet", rng.choice(TEXTS), vector
    return (*base_fields, speed, 1.0, 0.1, 0.1, size, *time_range, rng.choice(VEHICLES))


def _make_log_request(rng: random.Random, request_id: int) -> tuple:
    valid_timestamps = [
        "2024-03-10",
        "2024-03-10T02:00:30",
        "2024-03-10 02:01:00.5+09:00",
        "1969-12-31T23:59:59Z",
    ]
    bounds = [None, "", *valid_timestamps, "2024-02-30", "soon"]
    log_table = rng.choice([None, "gps_log", "can_log", "can_log", "GPS_LOG"])
    limit = rng.choice([None, 0, 1, 70, 400, 10_000, 10_001])
    return (
        request_id,
        log_table,
        rng.choice(VEHICLES),
        rng.choice(bounds),
        rng.choice(bounds + [None] * 4),
        limit,
    )


def _make_can_frame(rng: random.Random) -> tuple:
    size = rng.choice([0, 2, 3, 4, 8, 8, 8, 9])
    obd_response = (
        bytes([size, rng.choice([0x41, 0x41, 0x7F]), rng.randrange(4)])
        + rng.randbytes(6)
    )[:size]
    payload = rng.choice([None, rng.randbytes(size), *[obd_response] * 4])
    declared_size = rng.choice([size] * 5 + [8])
    return (
        rng.choice([DAY, DAY, DAY, None]),
        rng.choice(VEHICLES),
        rng.choice([1, 2, 3]),
        declared_size,
        payload,
    )


def _make_signal_definitions() -> list[tuple]:
    bit_fields = [
        (0, 32),
        (7, 32),
        (32, 32),
        (63, 1),
        (3, 14),
        (0, 33),
        (8, 0),
        (60, 8),
        (-1, 8),
    ]
    plain_signals = [
        (
            f"s{start}_{bits}_{big_endian}_{signed}",
            1,
            None,
            start,
            bits,
            big_endian,
            signed,
            0.5,
            -3.0,
            None,
        )
        for start, bits in bit_fields
        for big_endian in (True, False)
        for signed in (True, False)
    ]
    obd_signals = [("b", 0, 8), ("B", 0, 16), ("c", 1, 40), ("d", 2, 8)]
    return plain_signals + [
        (name, 2, pid, 24, bits, True, False, 2.0, 1.0, "")
        for name, pid, bits in obd_signals
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    logs = {"gps": [], "can": []}
    for drive in DRIVES:
        for log_type, row in _simulate_drive(rng, *drive):
            logs[log_type].extend(_inject_faults(rng, row))
    grid_shifting_fix = (
        DAY + timedelta(seconds=7),
        "Car",
        35.0,
        139.0,
        1.0,
        1.0,
        datetime(2024, 3, 30),
    )
    top_ks = [None, 0, 1, 3, 50, 50, 51]
    chunk_numbers = [None, -1, 0, 0, 1, 5, 11, 99]
    return {
        "gps_log": [*logs["gps"], grid_shifting_fix],
        "can_log": [*logs["can"], (DAY, "bus only", "speed", 1.0, DAY)],
        "csv_uploads": _make_uploads(rng),
        "chunk_files": _make_chunk_files(),
        "chunk_vectors": [
            _make_archived_chunk(rng, n, vector)
            for n, vector in enumerate(_make_vectors(rng, 36))
        ],
        "search_requests": [
            (n, rng.choice(TEXTS), rng.choice(top_ks), v)
            for n, v in enumerate(_make_vectors(rng, 30))
        ],
        "log_requests": [_make_log_request(rng, n) for n in range(120)],
        "chunk_requests": [
            (n, rng.choice(VEHICLES), rng.choice(chunk_numbers)) for n in range(50)
        ],
        "scene_labels": [
            (1, "car", datetime(2000, 1, 1), datetime(2030, 1, 1), "urban"),
            (
                2,
                "car",
                datetime(2024, 3, 10, 2, 0, 37),
                datetime(2024, 3, 10, 2, 3, 37),
                "idle",
            ),
            (3, "car", datetime(2024, 3, 11), datetime(2024, 3, 1), "reversed"),
            (4, "car", DAY, None, "open"),
            (
                5,
                SPECIAL_CHARS_VEHICLE,
                datetime(2024, 3, 21),
                datetime(2024, 3, 22),
                "winding",
            ),
        ],
        "can_frames": [_make_can_frame(rng) for _ in range(400)],
        "signal_defs": _make_signal_definitions(),
    }


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=5000,
        )
    return str(output_dir)

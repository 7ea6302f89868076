"""Compare approximate aggregations and regression fits with exact computations."""

import numpy as np
import pytest

from drivelake.analytics import driving, places
from drivelake.queries import signals, tracks
from drivelake.queries.shared_sql import HAS_VALID_POSITION, with_epoch_second, within
from drivelake.sources.dataset import read_table
from tests.support import connect_duckdb, make_df, reading, collect_tuples


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = connect_duckdb(data_dir).sql("""
        SELECT signal, vehicle_id, list(value) FROM can_log
        WHERE vehicle_id IS NOT NULL AND signal IS NOT NULL AND isfinite(value)
        GROUP BY GROUPING SETS ((signal, vehicle_id), (signal))""")
    values = {
        (signal, vehicle): np.array(numbers)
        for signal, vehicle, numbers in groups.fetchall()
    }
    actual = collect_tuples(signals.signal_quantiles_approx(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(numbers) for key, numbers in values.items()
    }
    for signal, vehicle, count, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            assert estimate in values[signal, vehicle]
            assert (values[signal, vehicle] < estimate).sum() <= (
                quantile + 0.005
            ) * count + 1
            assert (values[signal, vehicle] <= estimate).sum() >= (
                quantile - 0.005
            ) * count - 1


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_covered_cell_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    daily_cells = connect_duckdb(data_dir).sql(f"""
        SELECT ts::DATE, list((floor(lat * 10000), floor(lon * 10000))) FROM gps_log
        WHERE ts IS NOT NULL AND {HAS_VALID_POSITION} GROUP BY 1 ORDER BY 1""")
    expected, seen = [], set()
    for day, cells in daily_cells.fetchall():
        seen.update(cells)
        expected.append(
            (
                day,
                len(cells),
                *(
                    pytest.approx(len(distinct), rel=0.04, abs=3)
                    for distinct in (set(cells), seen)
                ),
            )
        )
    actual = collect_tuples(tracks.covered_cells_approx(spark, data_dir))
    assert actual == expected
    gps = read_table(spark, data_dir, "gps_log")
    result = [
        row[2:]
        for row in collect_tuples(
            places.estimate_covered_cells(gps.union(gps).repartition(7))
        )
    ]
    assert result == [row[2:] for row in actual]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_pedal_response_fit_matches_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    limits = {"throttle": 1, "brake": 1, "speed": 300}
    mean_exprs = ", ".join(
        f"avg(value) FILTER (signal = '{name}' AND {within('value', limit)}) AS {name}"
        for name, limit in limits.items()
    )
    samples = connect_duckdb(data_dir).sql(f"""
        WITH s AS (SELECT vehicle_id, sec, {mean_exprs} FROM {with_epoch_second("can_log")} GROUP BY ALL)
        SELECT s.vehicle_id, list([1, s.throttle, s.brake, s.speed, (n.speed - p.speed) / 2]) FROM s
        JOIN s p ON p.vehicle_id = s.vehicle_id AND p.sec = s.sec - 1 JOIN s n
        ON n.vehicle_id = s.vehicle_id AND n.sec = s.sec + 1
        WHERE s.speed > 0 AND s.throttle + s.brake + n.speed + p.speed IS NOT NULL GROUP BY 1 HAVING count(*) >= 30
        ORDER BY 1""")
    expected = []
    for vehicle, rows in samples.fetchall():
        inputs = np.array(rows)[:, :4]
        target = np.array(rows)[:, 4]
        fit = [None] * 5
        if (
            inputs[:, 1:].std(axis=0, ddof=1).min() >= 1e-6
            and np.linalg.det(np.corrcoef(inputs[:, 1:].T)) >= 1e-6
        ):
            weights = np.linalg.lstsq(inputs, target)[0]
            fit = [*weights, np.sqrt(np.mean((inputs @ weights - target) ** 2))]
        expected.append(pytest.approx((vehicle, len(rows), *fit), abs=1e-9))
    assert (
        len(expected) > 3
        and collect_tuples(signals.fit_pedal_response(spark, data_dir)) == expected
    )


def test_pedal_response_fit_is_null_for_constant_or_collinear_inputs(spark):
    brake_fns = {
        "unused": lambda throttle: 0.0,
        "coupled": lambda throttle: 1 - throttle,
    }
    rows = [
        reading(n, signal, value, vehicle)
        for vehicle, brake_fn in brake_fns.items()
        for n in range(40)
        for signal, value in (
            ("speed", 10.0 + n * n % 13),
            ("throttle", n % 7 / 10),
            ("brake", brake_fn(n % 7 / 10)),
        )
    ]
    result = collect_tuples(driving.pedal_response(make_df(spark, "can_log", rows)))
    assert result == [(name, 38, *[None] * 5) for name in sorted(brake_fns)]

"""Fuse GPS fixes, wheel speed, acceleration and yaw rate into a trajectory that is continuous across GPS outages.

Three Kalman smoothers run in sequence. Acceleration propagates speed between measurements, yaw rate
propagates heading, and speed and heading propagate position. Each runs forward and backward, so dead
reckoning during an outage is corrected towards the first fix after it. The steering angle is the fallback
when there is no yaw sensor, and a missing sensor only increases the noise variance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
)

from drivelake.analytics.quality import flag_jumps
from drivelake.analytics.seconds import SECOND_KEY, filter_signals, aggregate_per_second
from drivelake.analytics.tracks import STRETCH_GAP_S, TRIP_GAP_S
from drivelake.functions.geo import EARTH_RADIUS_M
from drivelake.functions.telemetry import finite_value, plausible_speed, plausible_value
from drivelake.functions.time import epoch_second, from_epoch_second
from drivelake.logs.versions import build_track
from drivelake.operators import kalman
from drivelake.operators.timeline import (
    BLOCK_COLUMN,
    BLOCK_S,
    OWN_BLOCK_COLUMN,
    find_runs,
    explode_overlapping_blocks,
)
from drivelake.schemas import CAN_COLUMNS
from drivelake.session import as_scratch_table

_OVERLAP_S = 900
_METRES_PER_DEGREE = np.radians(EARTH_RADIUS_M)
_MIN_MOVING_SPEED_M_S = 1.5
_UNKNOWN_VARIANCE = 1e10

# An IMU reports 327.67 when it is saturated.
_INERTIAL_RANGE = 327

# Standard deviations: measurement noise, then per-second process noise with and without a rate sensor.
_SPEED_NOISE_M_S = (0.15, 0.2, 1.5)
_HEADING_NOISE_DEGREES = (2.0, 1.0, 6.0)
_POSITION_NOISE_M = 3.0

_FUSED_SCHEMA = "vehicle_id STRING, sec BIGINT, lat DOUBLE, lon DOUBLE, speed DOUBLE, heading DOUBLE"
_FIX_COLUMNS = ("lat", "lon", "gps_speed", "heading", "fix_delay")
_SUBSECOND_DELAY_SQL = "double(extract(SECOND FROM ts) % 1)"


def _fill_missing(values: np.ndarray) -> np.ndarray:
    """Backward-fill NaNs and forward-fill any trailing ones. Return zeros if all values are NaN."""
    valid_indices = np.flatnonzero(~np.isnan(values))
    if not len(valid_indices):
        return np.zeros_like(values)
    return values[
        valid_indices[
            np.searchsorted(valid_indices, np.arange(len(values))).clip(
                max=len(valid_indices) - 1
            )
        ]
    ]


@dataclass(frozen=True)
class _Drive:
    """Per-second sensor data for one block.

    ``clock`` inserts a large gap between stretches (runs of continuous recording) to keep them independent.
    """

    data: dict[str, np.ndarray]
    starts: np.ndarray
    dt: np.ndarray
    clock: np.ndarray

    @classmethod
    def of(cls, data: dict[str, np.ndarray]) -> "_Drive":
        gaps = np.diff(data["sec"], prepend=-np.inf)
        starts = gaps > STRETCH_GAP_S
        return cls(
            data,
            starts,
            np.where(starts, 0, gaps),
            np.where(starts, 1e6, gaps).cumsum(),
        )

    def follow(
        self,
        increments: np.ndarray,
        process_std: np.ndarray,
        measurements: np.ndarray,
        measurement_std: float,
    ):
        """Integrate ``increments`` and correct their slow drift using the ``measurements`` at the fixes, modulo 360."""
        integrated = increments.cumsum()
        is_measured = ~np.isnan(measurements)
        drift = measurements - np.interp(
            self.clock + np.nan_to_num(self.data["fix_delay"]), self.clock, integrated
        )
        drift[is_measured] = np.unwrap(drift[is_measured], period=360)
        process_var = np.where(self.starts, _UNKNOWN_VARIANCE, process_std**2 * self.dt)
        model = (1.0 * ~self.starts, _fill_missing(drift) * self.starts, process_var)
        measurement_var = np.where(is_measured, measurement_std**2, np.inf)
        return (
            integrated
            + kalman.smooth(
                *(term[:, None, None] for term in model),
                drift[:, None],
                measurement_var,
            )[:, 0]
        )

    def follow_rate(
        self, rate: np.ndarray, measurements: np.ndarray, noise_stds: tuple
    ) -> np.ndarray:
        """Estimate a quantity from its ``measurements`` at the fixes and its sensor-reported ``rate`` of change."""
        reading_times = self.clock + np.nan_to_num(self.data["reading_delay"])
        increments = np.interp(self.clock - self.dt / 2, reading_times, rate) * self.dt
        process_std = np.where(np.isnan(increments), noise_stds[2], noise_stds[1])
        return self.follow(
            np.nan_to_num(increments), process_std, measurements, noise_stds[0]
        )

    def calibrate(
        self,
        readings: np.ndarray,
        reference: np.ndarray,
        usual_gain: float,
        trust: float,
    ) -> np.ndarray:
        """Scale ``readings`` to match ``reference`` using a least squares gain per stretch.

        The gain is regularized towards the prior ``usual_gain`` with weight ``trust``.
        """
        stretch_ids = self.starts.cumsum() - 1
        is_paired = ~np.isnan(readings * reference)
        sum_xy, sum_xx = (
            np.bincount(stretch_ids, np.where(is_paired, readings * other, 0))
            for other in (reference, readings)
        )
        return (
            readings * ((sum_xy + usual_gain * trust) / (sum_xx + trust))[stretch_ids]
        )

    def speed(self) -> np.ndarray:
        """Estimate speed in m/s. Wheel speed is calibrated because worn tyres and mph sensors change its scale."""
        gps_speed = self.data["gps_speed"] / 3.6
        wheel_speed = self.calibrate(
            self.data["wheel_speed"] / 3.6, gps_speed, usual_gain=1, trust=10
        )
        return self.follow_rate(
            self.data["accel_x"],
            np.where(np.isnan(gps_speed), wheel_speed, gps_speed),
            _SPEED_NOISE_M_S,
        ).clip(0)

    def heading(self, speed: np.ndarray) -> np.ndarray:
        """Estimate heading in degrees from north. GPS heading is ignored while stationary, when it is only noise."""
        gps_heading = np.where(
            speed > _MIN_MOVING_SPEED_M_S, self.data["heading"], np.nan
        )
        gps_turn_rate = (
            (np.roll(gps_heading, -1) - np.roll(gps_heading, 1) + 180) % 360 - 180
        ) / 2
        gps_turn_rate[(self.dt != 1) | (np.roll(self.dt, -1) != 1)] = np.nan
        steering_turn_rate = self.calibrate(
            self.data["steering"] * speed, gps_turn_rate, usual_gain=0, trust=1000
        )
        # The yaw rate is positive to the left, whereas headings run clockwise.
        rate = np.where(
            np.isnan(self.data["yaw_rate"]), steering_turn_rate, -self.data["yaw_rate"]
        )
        return self.follow_rate(rate, gps_heading, _HEADING_NOISE_DEGREES)

    def coordinate(
        self, name: str, velocity_m_s: np.ndarray, speed: np.ndarray
    ) -> np.ndarray:
        """Estimate the latitude or longitude column ``name`` by integrating the velocity along it between fixes."""
        increments = (
            (velocity_m_s + np.roll(velocity_m_s, 1)) / 2 * self.dt / _METRES_PER_DEGREE
        )
        return self.follow(
            increments, np.hypot(0.3, 0.05 * speed), self.data[name], _POSITION_NOISE_M
        )

    def estimates(self) -> dict[str, np.ndarray]:
        """Return the estimated position, speed in km/h and heading for every second."""
        speed = self.speed()
        heading = self.heading(speed)
        lat = self.coordinate("lat", speed * np.cos(np.radians(heading)), speed).clip(
            -90, 90
        )
        lon = self.coordinate(
            "lon",
            speed * np.sin(np.radians(heading)) / np.cos(np.radians(lat)).clip(1e-4),
            speed,
        )
        return {
            "lat": lat,
            "lon": (lon % 360 + 180) % 360 - 180,
            "speed": speed * 3.6,
            "heading": heading % 360 % 360,
        }


def _to_sorted_arrays(block: pa.Table) -> dict[str, np.ndarray]:
    sorted_block = block.drop_columns("vehicle_id").sort_by("sec")
    return {name: sorted_block[name].to_numpy() for name in sorted_block.column_names}


def _fuse_block(block: pa.Table) -> pa.Table:
    """Fuse the per-second rows of one vehicle and block, then drop the overlap with neighbouring blocks."""
    drive = _Drive.of(data := _to_sorted_arrays(block))
    fix_times = np.where(np.isnan(data["lat"]), np.nan, drive.clock)
    fix_gap = np.abs(
        drive.clock - [_fill_missing(fix_times), _fill_missing(fix_times[::-1])[::-1]]
    ).min(axis=0)
    fused = {
        "sec": data["sec"],
        **drive.estimates(),
        "fix_gap_s": fix_gap.astype(np.int32),
    }
    return pa.table({"vehicle_id": block["vehicle_id"], **fused}).filter(
        data[OWN_BLOCK_COLUMN]
    )


def _fuse_trip_block(block: pa.Table) -> pa.Table:
    """Like :func:`_fuse_block` for trips, but fuse twice: with all fixes, and without the held-out fixes."""
    data = _to_sorted_arrays(block)
    test_estimates = _Drive.of(
        data | {name: data[f"test_{name}"] for name in _FIX_COLUMNS}
    ).estimates()
    # Fall back to the unfiltered track points for trips in which every fix is flagged as a jump.
    trip_ids = _Drive.of(data).starts.cumsum()
    trip_has_fix = np.bincount(trip_ids, ~np.isnan(data["lat"]))[trip_ids] > 0
    data |= {
        name: np.where(trip_has_fix, data[name], data[f"point_{name}"])
        for name in ("lat", "lon")
    }

    elapsed_s = data["sec"] - data["sec"][0]
    last_point_time = np.fmax.accumulate(
        np.append(np.nan, elapsed_s + data["last_delay"])
    )[:-1]
    fused = {
        "sec": data["sec"],
        **_Drive.of(data).estimates(),
        "fix_gap_s": np.where(
            data["first_delay"] == 0, 0, elapsed_s - last_point_time
        ).round(6),
        **{
            f"test_{name}": pa.array(test_estimates[name], mask=~data["is_tested"])
            for name in ("lat", "lon")
        },
    }
    return pa.table({"vehicle_id": block["vehicle_id"], **fused}).filter(
        data[OWN_BLOCK_COLUMN] & data["in_trip"]
    )


def _circular_mean(degrees: str) -> Column:
    return expr(
        f"degrees(atan2(avg(sin(radians({degrees}))), avg(cos(radians({degrees})))))"
    )


def _aggregate_fixes_per_second(gps: DataFrame) -> DataFrame:
    """Average the valid, non-jump fixes and their sub-second offsets per vehicle and second."""
    return aggregate_per_second(
        flag_jumps(gps).filter("NOT is_jump"),
        lat=avg("lat"),
        lon=_circular_mean("lon"),
        gps_speed=avg(plausible_speed()),
        heading=_circular_mean("IF(heading BETWEEN 0 AND 360, heading, NULL)"),
        fix_delay=avg(expr(_SUBSECOND_DELAY_SQL)),
    )


def _aggregate_motion_per_second(can: DataFrame, imu: DataFrame | None) -> DataFrame:
    """Average the motion readings and their sub-second offsets per vehicle and second."""
    readings = filter_signals(can, "speed", "yaw_rate", "accel_x", "steering").select(
        *CAN_COLUMNS
    )
    if imu is not None:
        imu_readings = imu.unpivot(
            ["ts", "vehicle_id"], ["yaw_rate", "accel_x"], "signal", "value"
        )
        readings = readings.union(imu_readings.filter(F.abs("value") < _INERTIAL_RANGE))
    return aggregate_per_second(
        readings,
        wheel_speed=avg(plausible_value("speed")),
        **{
            signal: avg(finite_value(signal))
            for signal in ("yaw_rate", "accel_x", "steering")
        },
        reading_delay=avg(expr(_SUBSECOND_DELAY_SQL)),
    )


def _split_into_blocks(per_second: DataFrame, block_s: int) -> DataFrame:
    """Split every stretch that has a fix into overlapping blocks.

    Each block has an output range (``own_from`` to ``own_to``) and a padded input range (``seen_from`` to
    ``seen_to``). Blocks are split at the first fix of a period, so an outage of any length falls in one block
    along with both its endpoints. The result has one row per block and ``period`` in its input range.
    """
    timestamps = per_second.select(
        "vehicle_id", from_epoch_second("sec").alias("ts"), "sec"
    )
    bounds = {"start": (col("sec"), F.min), "end": (col("sec"), F.max)}
    stretches = find_runs(timestamps, ["vehicle_id"], STRETCH_GAP_S, bounds)

    def explode_periods(start_col: str, end_col: str) -> Column:
        return expr(
            f"explode(sequence(floor({start_col} / {block_s}), floor({end_col} / {block_s})))"
        )

    window = Window.partitionBy("vehicle_id", "start").orderBy("period")
    return (
        stretches.withColumn("period", explode_periods("start", "end"))
        .join(per_second.filter("lat IS NOT NULL"), ["vehicle_id", "period"])
        .filter("sec BETWEEN start AND end")
        .groupBy("vehicle_id", "period", "start", "end")
        .agg(F.min("sec").alias("cut"))
        .withColumn(
            "own_from",
            when(lag("cut").over(window).isNull(), col("start")).otherwise(col("cut")),
        )
        .withColumn("own_to", coalesce(lead("cut").over(window) - 1, "end"))
        .withColumn("seen_from", greatest(col("own_from") - _OVERLAP_S, "start"))
        .withColumn("seen_to", least(col("own_to") + _OVERLAP_S, "end"))
        .withColumn(BLOCK_COLUMN, col("period"))
        .withColumn("period", explode_periods("seen_from", "seen_to"))
    )


def fuse_sensors(
    gps: DataFrame,
    can: DataFrame,
    imu: DataFrame | None = None,
    block_s: int = 4 * 3600,
) -> DataFrame:
    """Estimate position, speed and heading for every recorded second of every stretch that has a fix.

    ``source`` is ``gnss`` for seconds with a valid, non-jump fix and ``dead_reckoning`` otherwise;
    ``fix_gap_s`` is the time to the nearest such fix. Samples from an optional add-on ``imu`` are treated like
    CAN readings. Long drives are fused in overlapping blocks; a task holds one row per second of one block.
    """
    per_second = _aggregate_fixes_per_second(gps).join(
        _aggregate_motion_per_second(can, imu), SECOND_KEY, "full"
    )
    per_second = as_scratch_table(
        per_second.withColumn("period", floor(col("sec") / block_s))
    )
    return (
        per_second.join(
            as_scratch_table(_split_into_blocks(per_second, block_s)),
            ["vehicle_id", "period"],
        )
        .filter("sec BETWEEN seen_from AND seen_to")
        .selectExpr(
            *per_second.columns,
            BLOCK_COLUMN,
            f"sec BETWEEN own_from AND own_to AS {OWN_BLOCK_COLUMN}",
        )
        .groupBy(BLOCK_COLUMN, "vehicle_id")
        .applyInArrow(_fuse_block, f"{_FUSED_SCHEMA}, fix_gap_s INT")
        .withColumns(
            {
                "ts": from_epoch_second("sec"),
                "source": expr("IF(fix_gap_s = 0, 'gnss', 'dead_reckoning')"),
            }
        )
        .select(
            "vehicle_id", "ts", "lat", "lon", "speed", "heading", "source", "fix_gap_s"
        )
    )


def _explode_trip_seconds(points: DataFrame, is_held_out: Column) -> DataFrame:
    """Return one row for every second that overlaps a trip.

    ``in_trip`` is true if the second starts within the trip, and ``is_tested`` if it starts between points
    that are not held out.
    """
    retained_ts = when(~is_held_out, col("ts"))
    trips = find_runs(
        points,
        ["vehicle_id"],
        TRIP_GAP_S,
        {"first": (retained_ts, F.min), "last": (retained_ts, F.max)},
    )
    start = epoch_second("start_ts")
    end = epoch_second("end_ts")
    ts = from_epoch_second("sec")
    flags = {
        "in_trip": ts >= col("start_ts"),
        "is_tested": ts.between(col("first"), col("last")),
    }
    return (
        trips.withColumn("sec", explode(sequence(start, end, lit(BLOCK_S))))
        .repartition(points.sparkSession.sparkContext.defaultParallelism, *SECOND_KEY)
        .withColumn(
            "sec", explode(sequence("sec", least(col("sec") + (BLOCK_S - 1), end)))
        )
        .select(
            *SECOND_KEY,
            *(
                condition.eqNullSafe(True).alias(name)
                for name, condition in flags.items()
            ),
        )
    )


def fuse_trips(
    gps: DataFrame,
    can: DataFrame,
    imu: DataFrame | None = None,
    holdout_s: int = 30,
    holdout_period_s: int = 180,
    block_s: int = 4 * 3600,
) -> DataFrame:
    """Like :func:`fuse_sensors` for every whole second of every trip, recorded or not, with holdout validation.

    ``fix_gap_s`` is the time since the latest track point; ``source`` is ``gps`` if that is under a second, else
    ``bridged``. ``test_lat`` and ``test_lon`` come from a second pass that holds out the fixes in the first
    ``holdout_s`` of every ``holdout_period_s`` seconds. Comparing them with the held-out fixes measures accuracy
    during outages. They are null before a trip's first retained point and after its last.
    """
    is_held_out = pmod(epoch_second(), holdout_period_s) < holdout_s
    delay = expr(_SUBSECOND_DELAY_SQL)
    points = as_scratch_table(build_track(gps))
    last_point = {f"point_{name}": max_by(name, "ts") for name in ("lat", "lon")}
    per_second = _explode_trip_seconds(points, is_held_out)
    for measurements in (
        aggregate_per_second(
            points, first_delay=F.min(delay), last_delay=F.max(delay), **last_point
        ),
        _aggregate_fixes_per_second(gps),
        _aggregate_fixes_per_second(gps.filter(~is_held_out)).withColumnsRenamed(
            {name: f"test_{name}" for name in _FIX_COLUMNS}
        ),
        _aggregate_motion_per_second(can, imu),
    ):
        per_second = per_second.join(measurements, SECOND_KEY, "left")
    return (
        explode_overlapping_blocks(
            per_second, col("sec"), _OVERLAP_S, _OVERLAP_S, block_s
        )
        .groupBy(BLOCK_COLUMN, "vehicle_id")
        .applyInArrow(
            _fuse_trip_block,
            f"{_FUSED_SCHEMA}, fix_gap_s DOUBLE, test_lat DOUBLE, test_lon DOUBLE",
        )
        .withColumns(
            {
                "ts": from_epoch_second("sec"),
                "source": expr("IF(fix_gap_s < 1, 'gps', 'bridged')"),
            }
        )
        .select(
            "vehicle_id",
            "ts",
            "lat",
            "lon",
            "speed",
            "heading",
            "source",
            "fix_gap_s",
            "test_lat",
            "test_lon",
        )
    )

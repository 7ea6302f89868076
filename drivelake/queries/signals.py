"""Signal analytics queries for driving behaviour, sensor health and recorder data quality."""

from pyspark.sql import DataFrame, SparkSession

from drivelake.analytics import driving, quality, safety, seconds, sensors, signals
from drivelake.sources.dataset import read_logs, read_table
from drivelake.sources.store import Store


def merged_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the GPS and CAN logs into one wide, per-second time series and store it.

    Returns one row per vehicle and second with data: the last GPS fix, the mean of each core signal, and the
    row count from each log.
    """
    return Store.scratch(spark).save(
        "merged_timeseries", seconds.merged_timeseries(*read_logs(spark, data_dir))
    )


def can_wide_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the CAN log from long to wide format, with one column per core signal at the original sample rate.

    Returns one row per vehicle and timestamp. Missing values are forward-filled for up to two seconds;
    ``filled`` counts the filled values.
    """
    return signals.pivot_and_forward_fill(read_table(spark, data_dir, "can_log"))


def signal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up signal statistics at three levels, to identify vehicles or days that deviate from the fleet.

    Returns one row per signal and group at each ``level`` (fleet, vehicle, day), using finite values only.
    """
    return signals.compute_signal_rollup(read_table(spark, data_dir, "can_log"))


def signal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each signal, for setting alert thresholds and plot scales.

    Returns one row per signal and vehicle, plus a fleet-wide row per signal with a null vehicle: ``readings``,
    ``p01``, ``p50`` and ``p99``.
    """
    return signals.estimate_signal_quantiles(read_table(spark, data_dir, "can_log"))


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise signal correlations, to detect swapped or dead channels.

    Returns one row per vehicle and signal pair, with the Pearson ``correlation`` of their per-second means over
    the ``seconds`` in which both are present.
    """
    return signals.compute_signal_correlations(read_table(spark, data_dir, "can_log"))


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily usage for each vehicle.

    Returns one row per vehicle and date: the seconds recorded by each log, the seconds spent moving and
    braking, the distance and the maximum speed.
    """
    return driving.compute_daily_summary(*read_logs(spark, data_dir))


def speed_throttle_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's speed and throttle histogram, the load profile that affects wear and consumption.

    Returns one row per vehicle, 10 km/h speed bin and 10% throttle bin, with the ``seconds`` spent in the bin
    and their ``share`` of the total.
    """
    return driving.compute_load_profile(read_table(spark, data_dir, "can_log"))


def harsh_braking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect decelerations above 0.3 g and link each event to its chunk.

    Returns one row per run of consecutive harsh braking seconds, with the speeds before and after, the
    ``peak_drop``, the maximum brake value and the ``chunk_id``.
    """
    gps, can = read_logs(spark, data_dir)
    return driving.detect_harsh_braking(can, gps)


def driving_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how harshly each vehicle is driven, normalised by distance.

    Returns one row per vehicle with CAN speed data: its distance, its share of time stationary, its seconds of
    braking and accelerating above 0.3 g, and ``harshness``, where 1 is the fleet average. Speeds are first
    calibrated against GPS, since some sensors report miles per hour.
    """
    gps, can = read_logs(spark, data_dir)
    return safety.score_driving_style(can, gps)


def braking_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find harsh braking hotspots, which suggest a problem with the road rather than the driver.

    Returns one row per grid cell of about 100 metres with a deceleration above 0.3 g: the ``vehicles`` seen there,
    the ``braking_vehicles`` among them, their ``braking_seconds``, and the ``peak_drop`` in km/h per second.
    """
    gps, can = read_logs(spark, data_dir)
    return safety.find_braking_hotspots(can, gps)


def fit_pedal_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each vehicle's acceleration on throttle, brake and speed, to compare engines and brakes.

    Returns one row per vehicle with at least 30 moving seconds: the least squares coefficients, in km/h per
    second, and the ``rmse``. These are null if the predictors are collinear.
    """
    return driving.pedal_response(read_table(spark, data_dir, "can_log"))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dropouts in individual signals, distinguishing sensor failures from recorder downtime.

    Returns one row per gap of more than five seconds and at most five minutes, with ``gps_times``, the GPS
    reports during the gap.
    """
    gps, can = read_logs(spark, data_dir)
    return sensors.find_signal_gaps(can, gps)


def stuck_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck steering and speed sensors.

    Returns one row per run of at least 30 seconds in which a signal repeated the same non-zero ``value``.
    """
    return sensors.find_stuck_signals(read_table(spark, data_dir, "can_log"))


def speed_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CAN speed with GPS speed, to detect calibration errors and unit mismatches.

    Returns one row per vehicle: the number of ``seconds`` with both speeds, and the ``bias``, ``rmse`` and
    ``gain`` of CAN relative to GPS.
    """
    return sensors.compare_speed_sources(*read_logs(spark, data_dir))


def can_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the offset between each vehicle's CAN and GPS clocks.

    Returns one row per vehicle: the ``lag_s``, from -5 to 5, that maximises the cross-correlation of CAN and
    GPS speed, with the number of per-second ``pairs`` and the ``correlation`` at that lag.
    """
    return sensors.estimate_clock_offsets(*read_logs(spark, data_dir)).drop("gain")


def calibrate_can_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct clock offsets and speed units in the CAN log, so that it is comparable with the GPS log.

    Returns one row per CAN row. If a vehicle's CAN and GPS speeds have a correlation of at least 0.9, its
    timestamps are shifted by ``lag_s`` and its speeds are divided by ``gain``; otherwise both columns are null
    and its readings are unchanged.
    """
    gps, can = read_logs(spark, data_dir)
    return sensors.calibrate(can, sensors.estimate_clock_offsets(gps, can))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order arrival of log rows, to decide when chunks can be finalised.

    Returns one row per log and arrival date: the total row count, the ``out_of_order`` and ``over_one_hour``
    late counts, and the exact median, 99th percentile and maximum delay in seconds.
    """
    return quality.compute_arrival_delays(*read_logs(spark, data_dir))

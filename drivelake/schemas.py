"""Table schemas for a telemetry dataset. All columns are nullable and all timestamps are timezone-naive."""

VECTOR_SIZE = 384

# CAN signals provided by every recorder. Each is pivoted into its own column in wide tables.
CORE_SIGNALS = ("brake", "speed", "steering", "throttle")

CAN_COLUMNS = ("ts", "vehicle_id", "signal", "value")
GPS_COLUMNS = ("ts", "vehicle_id", "lat", "lon", "speed", "heading")
LOG_COLUMNS = {"can_log": CAN_COLUMNS, "gps_log": GPS_COLUMNS}

SCHEMAS = {
    "can_log": "ts TIMESTAMP_NTZ, vehicle_id STRING, signal STRING, value DOUBLE, loaded_at TIMESTAMP_NTZ",
    "gps_log": (
        "ts TIMESTAMP_NTZ, vehicle_id STRING, lat DOUBLE, lon DOUBLE, speed DOUBLE, heading DOUBLE, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "imu_log": "ts TIMESTAMP_NTZ, vehicle_id STRING, yaw_rate DOUBLE, accel_x DOUBLE, loaded_at TIMESTAMP_NTZ",
    "chunk_vectors": (
        "chunk_id BIGINT, chunk_file STRING, text_repr STRING, vector ARRAY<FLOAT>, speed_mean DOUBLE, "
        "speed_std DOUBLE, lat_range DOUBLE, lon_range DOUBLE, num_rows INT, start_ts TIMESTAMP_NTZ, "
        "end_ts TIMESTAMP_NTZ, vehicle_id STRING"
    ),
    "csv_uploads": (
        "upload_id BIGINT, vehicle_id STRING, file_name STRING, started_at TIMESTAMP_NTZ, "
        "uploaded_at TIMESTAMP_NTZ, content STRING"
    ),
    "chunk_files": "file_id BIGINT, vehicle_id STRING, file_name STRING, content BINARY",
    "can_frames": "ts TIMESTAMP_NTZ, vehicle_id STRING, can_id BIGINT, dlc INT, payload BINARY",
    "signal_defs": (
        "signal STRING, can_id BIGINT, pid INT, start_bit INT, bit_length INT, big_endian BOOLEAN, "
        "is_signed BOOLEAN, factor DOUBLE, bias DOUBLE, unit STRING"
    ),
    "scene_labels": (
        "label_id BIGINT, vehicle_id STRING, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, scene STRING"
    ),
    "search_requests": "request_id BIGINT, q STRING, top_k INT, q_vector ARRAY<FLOAT>",
    "log_requests": (
        "request_id BIGINT, log_name STRING, vehicle_id STRING, start_text STRING, end_text STRING, "
        "row_limit INT"
    ),
    "chunk_requests": "request_id BIGINT, vehicle_id STRING, chunk_no INT",
}

"""Templated text descriptions of chunks, used for embedding and search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    concat_ws,
    format_string,
    lit,
    size,
    transform,
    when,
)

from drivelake.chunks.features import build_chunk_summaries
from drivelake.chunks.grid import ChunkGrid, chunk_file_name
from drivelake.functions.numeric import format_fixed_point_array, format_fixed_point

# Sentence templates, in output order. Changing them makes new embeddings incomparable with stored ones.
_INTRO_TEMPLATE = "Vehicle driving segment from file %s."
_SPEED_TEMPLATE = "Speed: mean=%s, std=%s, max=%s, min=%s."
_POSITION_TEMPLATE = "GPS range: lat=[%s, %s], lon=[%s, %s]."
_SIGNAL_TEMPLATE = "CAN %s: mean=%s."
_HEADING_TEMPLATE = "Heading: mean=%s."
_SIZE_TEMPLATE = "Segment contains %d data points."


def describe_chunks(summaries: DataFrame) -> DataFrame:
    """Add a ``text_repr`` column to chunk summaries, plus ``chunk_file`` if it is missing.

    If the summaries list their source ``columns``, sentences that depend on other columns are omitted.
    The heading is an arithmetic mean; see :mod:`drivelake.chunks.shape` for the circular mean.
    """

    def format_sentence(
        template: str, source_cols: list[str], decimals: int, *stat_cols: str
    ) -> Column:
        def fill_template(formatted_values: Column) -> Column:
            return format_string(
                template, *(formatted_values[i] for i in range(len(stat_cols)))
            )

        text = transform(
            array(format_fixed_point_array(array(*stat_cols), decimals)), fill_template
        )[0]
        if "columns" not in summaries.columns:
            return text
        return when(size(array_except(lit(source_cols), "columns")) == 0, text)

    def format_signal_sentence(entry: Column) -> Column:
        return format_string(
            _SIGNAL_TEMPLATE, entry["signal"], format_fixed_point(entry["mean"], 2)
        )

    text = concat_ws(
        " ",
        format_string(_INTRO_TEMPLATE, "chunk_file"),
        format_sentence(
            _SPEED_TEMPLATE,
            ["speed"],
            2,
            "speed_mean",
            "speed_std",
            "speed_max",
            "speed_min",
        ),
        format_sentence(
            _POSITION_TEMPLATE,
            ["lat", "lon"],
            6,
            "lat_min",
            "lat_max",
            "lon_min",
            "lon_max",
        ),
        transform("signals", format_signal_sentence),
        format_sentence(_HEADING_TEMPLATE, ["heading"], 1, "heading_mean"),
        format_string(_SIZE_TEMPLATE, "num_rows"),
    )
    with_file = (
        summaries
        if "chunk_file" in summaries.columns
        else summaries.withColumn("chunk_file", chunk_file_name())
    )
    return with_file.withColumn("text_repr", text)


def describe_logs(gps: DataFrame, can: DataFrame) -> DataFrame:
    """Build summaries and descriptions of the one-minute chunks of the GPS and CAN logs."""
    return describe_chunks(build_chunk_summaries(ChunkGrid.of(gps), gps, can))

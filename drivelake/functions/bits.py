"""Bit field extraction from CAN frame payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_FIELD_BITS = 32
_SPAN_BYTES = 5


def byte_at(payload: str, index: int) -> Column:
    """Return the byte at zero-based ``index`` as an integer, or null if it is past the end of the payload."""
    return expr(f"CAST(conv(hex(substring({payload}, {index + 1}, 1)), 16, 10) AS INT)")


def field_fits(payload: str, start_bit: str, bit_length: str) -> Column:
    """Return true if the field is 1 to 32 bits long and lies entirely within the payload."""
    return expr(
        f"{bit_length} BETWEEN 1 AND {MAX_FIELD_BITS} AND {start_bit} >= 0"
        f" AND bigint({start_bit}) + {bit_length} <= 8 * length({payload})"
    )


def bit_field(
    payload: str, start_bit: str, bit_length: str, big_endian: str, is_signed: str
) -> Column:
    """Decode a field that satisfies :func:`field_fits` as an integer, using two's complement if signed.

    Big-endian fields number bits from the most significant bit of byte 0 and are stored MSB first; little-endian
    fields number them from its least significant bit and are stored LSB first. A field spans at most five
    bytes, which are read as one word, so the read never reaches the sign bit of a BIGINT.
    """
    span = f"rpad(substring({payload}, int({start_bit} div 8) + 1, {_SPAN_BYTES}), {_SPAN_BYTES}, x'00')"
    word = f"CAST(conv(hex({span}), 16, 10) AS BIGINT)"
    swapped_span = ", ".join(
        f"substring({span}, {position}, 1)" for position in range(_SPAN_BYTES, 0, -1)
    )
    swapped_word = f"CAST(conv(hex(concat({swapped_span})), 16, 10) AS BIGINT)"
    left_aligned = (
        f"IF({big_endian}, shiftleft({word}, {64 - 8 * _SPAN_BYTES} + {start_bit} % 8),"
        f" shiftleft({swapped_word}, 64 - {bit_length} - {start_bit} % 8))"
    )
    return expr(
        f"IF({is_signed}, shiftright({left_aligned}, 64 - {bit_length}),"
        f" shiftrightunsigned({left_aligned}, 64 - {bit_length}))"
    )

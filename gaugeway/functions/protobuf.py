"""Proto3 request encoding using built-in expressions.

The message is ``{string sensor = 1; double value = 2; Time timestamp = 3}`` with
``Time {int64 seconds = 1; int32 nanos = 2}``. Spark's ``to_protobuf`` requires a separate jar, and
this one small message does not warrant that dependency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Each tag is (field_number << 3) | wire_type.
SENSOR_TAG = 0x0A
VALUE_TAG = 0x11
TIMESTAMP_TAG = 0x1A
SECONDS_TAG = 0x08
NANOS_TAG = 0x10

_BYTE_LOOKUP = f"X'{bytes(range(256)).hex()}'"
# The largest value that fits in a five-byte varint.
_MAX_SHORT_VARINT = (1 << 35) - 1


def _byte(number: str) -> str:
    return f"substring({_BYTE_LOOKUP}, int({number}) + 1, 1)"


def _short_varint(number: str) -> str:
    """Build SQL to varint-encode a number from 0 to ``_MAX_SHORT_VARINT`` using a single bigint."""
    bit_groups = [
        f"shiftleft(shiftright({number}, {7 * i}) & 127L, {32 - 8 * i})"
        for i in range(5)
    ]
    shift_cases = " ".join(
        f"WHEN {number} < {128 << 7 * i} THEN {32 - 8 * i}" for i in range(4)
    )
    packed = f"shiftright({' | '.join(bit_groups)} | {0x8080808080}, CASE {shift_cases} ELSE 0 END)"
    return f"unhex(hex({packed} ^ 128))"


def _varint(number: str) -> str:
    """Build SQL for a varint: 7 bits per byte, lowest first, continuation bit on all but the last.

    Long varints are encoded in a loop. Unrolling all ten bytes makes Spark generate a method too
    large for the JVM to JIT-compile, so the whole stage would be interpreted.
    """
    shifted_values = (
        f"transform(sequence(0, 63, 7), _shift -> shiftrightunsigned({number}, _shift))"
    )
    byte = _byte("(_rest & 127) + if(shiftrightunsigned(_rest, 7) = 0, 0, 128)")
    append_byte = f"(_bytes, _rest) -> if(_rest = 0, _bytes, concat(_bytes, {byte}))"
    long_varint = f"aggregate({shifted_values}, X'', {append_byte})"
    return f"if({number} < 0 OR {number} > {_MAX_SHORT_VARINT}, {long_varint}, {_short_varint(number)})"


def _field(tag: int, content: str, omit_condition: str = "false") -> str:
    return f"if({omit_condition}, X'', concat(X'{tag:02x}', {content}))"


def double_bits(value_col: str) -> Column:
    """Return the IEEE 754 bits of the double column ``value_col``, with a single canonical NaN.

    Scaling by a power of two is exact and yields the significand. The logarithm may underestimate
    the exponent, so a significand that ends up one bit too long is halved.
    """
    exponent = f"greatest(floor(log2(abs({value_col})) - 1e-9), -1022)"
    scaled = f"bigint(abs({value_col}) / pow(2, {exponent}) * {1 << 52}D)"
    significand = f"least({scaled}, shiftright({scaled}, 1) + {1 << 52})"
    magnitude = f"""CASE WHEN {value_col} = 0 THEN 0
        WHEN abs({value_col}) = double('inf') THEN {0x7FF << 52}
        ELSE shiftleft({exponent} + 1022, 52) + {significand} END"""
    is_negative = f"{value_col} < 0 OR {value_col} = 0 AND pow({value_col}, -1) < 0"
    sign = f"shiftleft(bigint({is_negative}), 63)"
    return expr(f"if(isnan({value_col}), {0x7FF8 << 48}, {sign} | {magnitude})")


def encode_timestamp(seconds_col: str, nanos_col: str) -> Column:
    """Encode the nested ``Time`` message from the given columns."""
    seconds_field = _field(SECONDS_TAG, _varint(seconds_col), f"{seconds_col} = 0")
    nanos_field = _field(NANOS_TAG, _varint(f"bigint({nanos_col})"), f"{nanos_col} = 0")
    return expr(f"concat({seconds_field}, {nanos_field})")


def encode_request(sensor_col: str, value_bits_col: str, time_col: str) -> Column:
    """Encode a request from sensor name, ``double_bits`` and nullable ``encode_timestamp`` columns."""
    sensor_bytes = (
        f"{_short_varint(f'octet_length({sensor_col})')}, binary({sensor_col})"
    )
    value_bytes = ", ".join(
        _byte(f"shiftright({value_bits_col}, {8 * i}) & 255") for i in range(8)
    )
    fields = (
        _field(SENSOR_TAG, sensor_bytes, f"{sensor_col} = ''"),
        _field(VALUE_TAG, value_bytes, f"{value_bits_col} = 0"),
        _field(
            TIMESTAMP_TAG,
            f"{_byte(f'length({time_col})')}, {time_col}",
            f"{time_col} IS NULL",
        ),
    )
    return expr(f"concat({', '.join(fields)})")


def add_length_prefix(body_col: str) -> Column:
    """Prefix the binary column ``body_col`` with its length as a varint."""
    return expr(f"concat({_short_varint(f'length({body_col})')}, {body_col})")

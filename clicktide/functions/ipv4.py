"""IPv4 address conversions. Events store addresses packed big-endian into a signed 32-bit integer."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ADDRESS_SPACE = 2**32
_DOTTED_QUAD = r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"


def to_unsigned(packed_ip: Column) -> Column:
    """Convert a packed address to an unsigned value (0 to 2**32 - 1), matching the ordering of IP ranges."""
    return packed_ip.cast("long").bitwiseAND(_ADDRESS_SPACE - 1)


def to_signed(address: Column) -> Column:
    """Convert an unsigned address to its packed form, which is negative for 128.0.0.0 and above."""
    return (
        F.when(address >= _ADDRESS_SPACE // 2, address - _ADDRESS_SPACE)
        .otherwise(address)
        .cast("int")
    )


def format_address(packed_ip: Column) -> Column:
    """Format a packed address as a dotted quad, such as ``192.168.1.1``."""
    octets = [
        F.shiftright(packed_ip, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    ]
    return F.when(packed_ip.isNotNull(), F.concat_ws(".", *octets))


def parse_address(text: Column) -> Column:
    """Parse a dotted quad into an unsigned address, or return null if invalid. Hostnames are not resolved."""
    octets = F.split(text, r"\.").try_cast("array<bigint>")
    address = reduce(
        lambda acc, octet: acc * 256 + octet, (F.get(octets, i) for i in range(4))
    )
    return F.when(text.rlike(_DOTTED_QUAD) & (F.array_max(octets) <= 255), address)

"""Column expressions that validate IP addresses and CIDR blocks and convert them to integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.text import matches_fully

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = r"\.".join([_OCTET] * 4)
_CIDR = rf"{_IPV4}/(?:3[0-2]|[12]?\d)"


def _ipv6_pattern() -> str:
    """Build a regex for RFC 4291 addresses: eight groups, or at most seven around one ``::``."""
    group = "[0-9A-Fa-f]{1,4}"

    def build_suffix(num_groups: int) -> str:
        if num_groups < 2:
            return group * num_groups
        return f"(?:{group}:){{{num_groups - 2}}}(?:{group}:{group}|{_IPV4})"

    def build_prefix(max_groups: int) -> str:
        return f"(?:{group}(?::{group}){{0,{max_groups - 1}}})?" if max_groups else ""

    return "|".join(
        [
            build_suffix(8),
            *(
                f"{build_prefix(7 - suffix_groups)}::{build_suffix(suffix_groups)}"
                for suffix_groups in range(8)
            ),
        ]
    )


def is_ipv4(address: Column) -> Column:
    """Check whether a string is a dotted-quad IPv4 address without leading zeros or whitespace."""
    return matches_fully(address, _IPV4)


def is_ip_address(address: Column) -> Column:
    """Check whether a string is a valid IPv4 or IPv6 address."""
    return matches_fully(address, f"{_IPV4}|{_ipv6_pattern()}")


def ipv4_to_number(address: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit value; return null for any other string."""
    return F.when(is_ipv4(address), _parse_dotted_quad(address))


def cidr_range(cidr: Column) -> Column:
    """Convert an IPv4 CIDR block to ``struct(ip_start, ip_end)``.

    Returns null if the block is malformed or has host bits set.
    """
    start = _parse_dotted_quad(F.substring_index(cidr, "/", 1))
    size = F.pow(2, 32 - F.substring_index(cidr, "/", -1).try_cast("int")).try_cast(
        "bigint"
    )
    return F.when(
        matches_fully(cidr, _CIDR) & (F.try_mod(start, size) == 0),
        F.struct(start.alias("ip_start"), (start + size - 1).alias("ip_end")),
    )


def _parse_dotted_quad(address: Column) -> Column:
    ip_number = F.lit(0).cast("bigint")
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        ip_number = ip_number * 256 + octet.try_cast("smallint")
    return ip_number

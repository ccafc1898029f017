"""IP addresses in one binary form, whatever their spelling, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"
_IPV4_END = rf":{_OCTET}(?:\.{_OCTET}){{3}}\z"
_GROUPS = r"^(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?\z"


def _ipv4_hex(text: Column) -> Column:
    """Eight hexadecimal digits of four decimal numbers."""
    return F.lower(F.array_join(F.transform(F.split(text, r"\."), lambda n: F.lpad(F.hex(n.cast("int")), 2, "0")), ""))


def address_hex(text: Column) -> Column:
    """An IPv4 address as 8 lower-case hexadecimal digits, an IPv6 one as 32; null for any other text.

    Spaces around the address are ignored. IPv4 numbers have no leading zeros. IPv6
    may be in upper case, leave out leading zeros, replace one run of zero groups by
    ``::`` and end in an IPv4 address; zones are not accepted.
    """
    text = F.lower(F.trim(text))
    tail = F.regexp_extract(text, _IPV4_END, 0)
    tail_hex = _ipv4_hex(F.substring(tail, 2, 15))
    plain = F.when(tail == "", text).otherwise(
        F.concat(F.left(text, F.length(text) - F.length(tail) + 1), F.left(tail_hex, F.lit(4)), F.lit(":"), F.right(tail_hex, F.lit(4)))
    )
    halves = F.split(plain, "::", -1)

    def groups(half: Column) -> Column:
        return F.filter(F.split(half, ":"), lambda g: g != "")

    first, second = groups(F.get(halves, F.lit(0))), groups(F.coalesce(F.get(halves, F.lit(1)), F.lit("")))
    missing = 8 - F.size(first) - F.size(second)
    right_number = F.when(F.size(halves) == 1, missing == 0).otherwise((F.size(halves) == 2) & (missing >= 1))
    valid = F.forall(halves, lambda half: half.rlike(_GROUPS)) & right_number
    whole = F.concat(first, F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), second)
    ipv6 = F.when(valid, F.array_join(F.transform(whole, lambda g: F.lpad(g, 4, "0")), ""))
    return F.when(text.rlike(_IPV4), _ipv4_hex(text)).when(text.contains(":"), ipv6)


def network_of(address: Column) -> Column:
    """The network of an :func:`address_hex`: ``10.7.0.0/16``, or ``fd00:0::/32`` for IPv6."""

    def number(start: int) -> Column:
        return F.conv(F.substring(address, start, 2), 16, 10)

    def group(start: int) -> Column:
        return F.lower(F.conv(F.substring(address, start, 4), 16, 16))

    ipv4 = F.concat(number(1), F.lit("."), number(3), F.lit(".0.0/16"))
    return F.when(F.length(address) == 8, ipv4).when(F.length(address) == 32, F.concat(group(1), F.lit(":"), group(5), F.lit("::/32")))

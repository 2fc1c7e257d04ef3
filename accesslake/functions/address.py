"""Client addresses and their networks, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"(?:{_NUMBER}\.){{3}}{_NUMBER}"
_GROUPS = "[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,7}"
_KEPT_GROUPS = 3


IPV4_NETWORK_BITS = (32, 24, 16, 8)
IPV6_NETWORK_BITS = (64, 48, 32)


def _is_ipv4(ip: Column) -> Column:
    return ip.rlike(rf"^{_IPV4}\z")


def _ipv6_groups(ip: Column) -> Column:
    """The eight groups of an IPv6 address in any text form, in lower-case hexadecimal
    without leading zeros; NULL for any other text."""
    # An IPv4 address at the end stands for the last two of the eight groups.
    text = F.regexp_replace(F.lower(ip), rf"(?<=:){_IPV4}\z", "0:0")
    sides = F.split(text, "::", -1)
    head, tail = F.get(sides, 0), F.coalesce(F.get(sides, 1), F.lit(""))

    def groups(side: Column) -> Column:
        return F.filter(F.split(side, ":", -1), lambda group: group != "")

    given = F.size(groups(head)) + F.size(groups(tail))
    good_sides = F.forall(sides, lambda side: side.rlike(rf"^(?:{_GROUPS})?\z"))
    ipv6 = good_sides & F.when(F.size(sides) == 1, given == 8).otherwise((F.size(sides) == 2) & (given < 8))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - given, F.lit(0)).cast("int"))
    return F.when(ipv6, F.transform(F.concat(groups(head), zeros, groups(tail)),
                                    lambda group: F.regexp_replace(group, "^0+(?=.)", "")))


def shortened_address(ip: Column) -> Column:
    """The network part of an address: IPv4 with 0 as its last number, IPv6 as its first
    three groups in lower-case hexadecimal, then '::'. Every text form of an address counts,
    and a shortened one stays as it is. Any other text becomes '-', and NULL stays NULL."""
    short = F.concat(F.array_join(F.slice(_ipv6_groups(ip), 1, _KEPT_GROUPS), ":"), F.lit("::"))
    return (F.when(ip.isNull(), F.lit(None)).when(_is_ipv4(ip), F.regexp_replace(ip, r"[0-9]+\z", "0"))
            .otherwise(F.coalesce(short, F.lit("-"))))


def networks_of(ip: Column) -> Column:
    """The nested networks of an address, smallest first, written like '10.1.7.0/24' or
    '2001:db8:0::/48'; NULL for any other text."""
    numbers = F.transform(F.split(ip, r"\."), lambda number: F.regexp_replace(number, "^0+(?=.)", ""))
    ipv4 = F.array(*[
        F.concat(F.array_join(F.concat(F.slice(numbers, 1, bits // 8), F.array_repeat(F.lit("0"), 4 - bits // 8)), "."), F.lit(f"/{bits}"))
        for bits in IPV4_NETWORK_BITS])
    groups = _ipv6_groups(ip)
    ipv6 = F.array(*[F.concat(F.array_join(F.slice(groups, 1, bits // 16), ":"), F.lit(f"::/{bits}")) for bits in IPV6_NETWORK_BITS])
    return F.when(_is_ipv4(ip), ipv4).when(groups.isNotNull(), ipv6)

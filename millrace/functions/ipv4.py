"""IPv4 text <-> unsigned 32-bit number, as bigint columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ipv4_to_number(c: Column | str) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for four decimal octets 0-255, else NULL.

    IPv6 text, host names, missing octets and octets above 255 give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    octets = [F.substring_index(F.substring_index(c, ".", i), ".", -1).try_cast("bigint") for i in (1, 2, 3, 4)]
    ok = F.translate(c, "0123456789", "") == "..."
    for o in octets:
        ok = ok & o.isNotNull() & (o <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, number)


def number_to_ipv4(c: Column | str) -> Column:
    """Dotted text of an unsigned 32-bit number held in a bigint."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat_ws(
        ".",
        *[F.shiftright(c, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)],
    )

"""IP addresses as bit strings, so that CIDR membership becomes an equi-join.

An address is written as its 32 (IPv4) or 128 (IPv6) bits; a network with
prefix length p is the first p bits of its address.  ``address in network``
is then ``left(address_bits, p) = network_bits``, which Spark can answer with
a hash join on (version, p, prefix bits) instead of a range or nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.functions.canonical import IPV4_RE
from ioclake.functions.pyhelpers import ipv6_bits_udf
from ioclake.functions.text import col_of


def ipv4_long(c: Column | str) -> Column:
    """Numeric value of a strict dotted-quad string; NULL when not one."""
    c = col_of(c)
    parts = F.split(c, r"\.")
    n = (
        parts.getItem(0).cast("long") * 16777216
        + parts.getItem(1).cast("long") * 65536
        + parts.getItem(2).cast("long") * 256
        + parts.getItem(3).cast("long")
    )
    return F.when(c.rlike(IPV4_RE), n)


def ipv4_bits(c: Column | str) -> Column:
    return F.lpad(F.bin(ipv4_long(c)), 32, "0")


def ipv6_bits(c: Column | str) -> Column:
    c = col_of(c)
    return ipv6_bits_udf(F.when(c.contains(":"), c))


def ip_version(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c.rlike(IPV4_RE), F.lit(4)).when(c.contains(":"), F.lit(6))


def ip_bits(c: Column | str) -> Column:
    """Bits of a valid IPv4 or IPv6 address text (no strip, no refang); else NULL."""
    c = col_of(c)
    return F.when(c.rlike(IPV4_RE), ipv4_bits(c)).otherwise(ipv6_bits(c))


def with_ip_bits(df: DataFrame, value_col: str, prefix: str = "ip") -> DataFrame:
    """Add ``{prefix}_version`` and ``{prefix}_bits`` for a column of address text."""
    v = F.col(value_col)
    return df.withColumn(f"{prefix}_bits", ip_bits(v)).withColumn(
        f"{prefix}_version",
        F.when(F.col(f"{prefix}_bits").isNull(), F.lit(None)).when(
            F.length(F.col(f"{prefix}_bits")) == 32, F.lit(4)
        ).otherwise(F.lit(6)),
    )


def parse_networks(df: DataFrame, network_col: str = "network") -> DataFrame:
    """Add version, prefix_len and net_bits (the first prefix_len bits) for CIDR text."""
    net = F.col(network_col)
    addr = F.regexp_extract(net, r"^([^/]*)", 1)
    plen_txt = F.regexp_extract(net, r"/([0-9]{1,3})$", 1)
    out = with_ip_bits(df.withColumn("_addr", addr), "_addr", "_net")
    plen = F.when(plen_txt == "", F.when(F.col("_net_version") == 4, 32).otherwise(128)).otherwise(
        plen_txt.cast("int")
    )
    out = out.withColumn("prefix_len", plen.cast("int"))
    max_len = F.when(F.col("_net_version") == 4, 32).otherwise(128)
    out = out.filter(F.col("_net_bits").isNotNull() & (F.col("prefix_len") <= max_len))
    return (
        out.withColumn("version", F.col("_net_version"))
        .withColumn("net_bits", F.substring(F.col("_net_bits"), 1, F.col("prefix_len")))
        .drop("_addr", "_net_bits", "_net_version")
    )


def bits_in(bits: Column, version: Column, cidrs: tuple[str, ...]) -> Column:
    """True when an address (as bits) lies in any of a short literal list of CIDRs."""
    import ipaddress

    conds = []
    for cidr in cidrs:
        net = ipaddress.ip_network(cidr)
        width = 32 if net.version == 4 else 128
        prefix = format(int(net.network_address), f"0{width}b")[: net.prefixlen]
        conds.append((version == net.version) & bits.startswith(prefix))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))

"""Network operators: CIDR membership, geo/ASN tags, allowlists and egress screening.

CIDR matching is an equi-join on (version, prefix length, prefix bits): each
address is expanded once per distinct prefix length present in the network
table (a handful), never compared against every network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.canonical import IPV4_RE
from ioclake.functions.ipaddr import bits_in, ipv6_bits, parse_networks, with_ip_bits
from ioclake.tables import broadcast_if_small, read

# 10.0.0.0/8, 127.0.0.0/8, 169.254.0.0/16, 172.16.0.0/12 and 192.168.0.0/16, told from the text of an address.
PRIVATE_IPV4_RE = r"^(10|127|169\.254|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\."
PRIVATE_NETWORKS_V6 = ("::1/128", "fc00::/7", "fe80::/10")

HEAD_BITS = 16

# Networks an outbound fetch may never reach.
DENIED_NETWORKS = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "100.64.0.0/10",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "224.0.0.0/4",
    "240.0.0.0/4",
    "::1/128",
    "fc00::/7",
    "fe80::/10",
)


def match_networks(addresses: DataFrame, networks: DataFrame, value_col: str = "address") -> DataFrame:
    """All (address row, network) pairs where the address lies in the network.

    ``addresses`` needs ``ip_bits``/``ip_version`` (see with_ip_bits);
    ``networks`` is the output of parse_networks.  Returns the address columns
    plus the network columns.
    """
    lengths = networks.select("version", "prefix_len").distinct()
    lengths = broadcast_if_small(lengths, 1000)
    expanded = addresses.where(F.col("ip_bits").isNotNull()).join(
        lengths, addresses.ip_version == lengths.version
    ).drop("version")
    expanded = expanded.withColumn("net_bits", F.substring("ip_bits", 1, F.col("prefix_len")))
    nets = networks.withColumnRenamed("version", "ip_version")
    return expanded.join(nets, ["ip_version", "prefix_len", "net_bits"])


def ip_network_membership(resolutions: DataFrame, networks: DataFrame) -> DataFrame:
    addrs = resolutions.where(F.col("address").isNotNull()).select("address").distinct()
    addrs = with_ip_bits(addrs, "address")
    nets = parse_networks(networks.select("network"))
    return match_networks(addrs, nets).select("address", "network", "prefix_len")


def longest_prefix(rows: DataFrame, key: str, networks: DataFrame) -> DataFrame:
    """Per ``key`` the most specific matching network (country_code, asn) or no row."""
    nets = parse_networks(networks)
    m = match_networks(rows, nets)
    return m.groupBy(key).agg(
        F.max_by(F.struct("network", "country_code", "asn"), "prefix_len").alias("best")
    ).select(key, "best.network", "best.country_code", "best.asn")


def network_head(bits: F.Column) -> F.Column:
    """What an address shares with all its networks in ``networks_by_head``: its version's width and first 16 bits."""
    return F.concat(F.length(bits).cast("string"), F.lit(":"), F.substring(bits, 1, HEAD_BITS))


def networks_by_head(networks: DataFrame) -> DataFrame:
    """``_net_head`` and ``_nets``, the networks that hold addresses with that head, the most specific first.

    There are at most two times 65,536 heads, so the table can always be sent to the addresses.
    """
    nets = parse_networks(networks)
    missing = F.greatest(HEAD_BITS - F.col("prefix_len"), F.lit(0))
    ends = F.sequence(F.lit(0), F.pow(F.lit(2), missing).cast("int") - 1)
    width = F.when(F.col("version") == 4, "32:").otherwise("128:")
    heads = F.transform(ends, lambda k: F.concat(width, F.substring("net_bits", 1, HEAD_BITS), F.lpad(F.bin(k), missing, F.lit("0"))))
    each = nets.select(F.explode(heads).alias("_net_head"), F.struct("prefix_len", "net_bits", "country_code", "asn").alias("net"))
    return F.broadcast(each.groupBy("_net_head").agg(F.sort_array(F.collect_list("net"), asc=False).alias("_nets")))


def most_specific(bits: F.Column, nets: F.Column) -> F.Column:
    """The first of ``_nets`` that holds the address."""
    return F.get(F.filter(nets, lambda n: bits.startswith(n["net_bits"])), F.lit(0))


def _ip_rows(indicators: DataFrame, *extra: str) -> DataFrame:
    """IP-typed indicators with the bits of their value when it is a valid address of the type."""
    ip = indicators.where(F.col("type").isin("ipv4", "ipv6")).select("id", "type", "value", *extra)
    ip = with_ip_bits(ip, "value")
    valid = ((F.col("type") == "ipv4") & (F.col("ip_version") == 4)) | (
        (F.col("type") == "ipv6") & (F.col("ip_version") == 6)
    )
    return ip.where(valid)


def append_tag(tags: F.Column, tag: F.Column) -> F.Column:
    """Append ``tag`` unless it is NULL or already present."""
    return F.when(tag.isNull() | F.coalesce(F.array_contains(tags, tag), F.lit(False)), tags).otherwise(
        F.concat(tags, F.array(tag))
    )


def tag_with_network(indicators: DataFrame, networks: DataFrame, kind: str, tags_col: str = "tags") -> DataFrame:
    """Append 'country:XX' or 'asn:AS<n>' from the longest-prefix network to IP rows."""
    best = longest_prefix(_ip_rows(indicators), "id", networks)
    tag = (
        F.concat(F.lit("country:"), F.col("country_code"))
        if kind == "country"
        else F.concat(F.lit("asn:AS"), F.col("asn").cast("string"))
    )
    best = best.select("id", tag.alias("_tag"))
    j = indicators.join(best, "id", "left")
    return j.withColumn(tags_col, append_tag(F.col(tags_col), F.col("_tag"))).drop("_tag")


def tag_country(indicators: DataFrame, networks: DataFrame) -> DataFrame:
    return tag_with_network(indicators, networks, "country")


def tag_asn(indicators: DataFrame, networks: DataFrame) -> DataFrame:
    return tag_with_network(indicators, networks, "asn")


def country_exposure(indicators: DataFrame, networks: DataFrame) -> DataFrame:
    """Valid IP indicators per (country, asn) of their most specific network."""
    ips = _ip_rows(indicators, "severity")
    best = longest_prefix(ips, "id", networks)
    j = ips.select("id", "severity").join(best, "id", "left")
    return j.groupBy("country_code", "asn").agg(
        F.count(F.lit(1)).alias("indicators"),
        F.count_if(F.col("severity").isin("high", "critical")).alias("high"),
    )


def drop_private_ips(indicators: DataFrame) -> DataFrame:
    """Drop IPv4 rows in private/loopback/link-local space and the IPv6 equivalents."""
    return indicators.where(~is_private_ip(F.col("type"), F.col("value")))


def is_private_ip(type_col: F.Column, value_col: F.Column) -> F.Column:
    """Whether an address is private; IPv4 text is not turned into bits for it, and only IPv6 rows reach Python."""
    v4 = (type_col == "ipv4") & value_col.rlike(PRIVATE_IPV4_RE) & value_col.rlike(IPV4_RE)
    v6 = (type_col == "ipv6") & bits_in(ipv6_bits(F.when(type_col == "ipv6", value_col)), F.lit(6), PRIVATE_NETWORKS_V6)
    return F.coalesce(v4 | v6, F.lit(False))


def _entries(allowlist: DataFrame, kind: str) -> DataFrame:
    return allowlist.where(F.col("list_kind") == kind).select("value").distinct()


def allow_ips(indicators: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Drop IP rows whose canonical address text equals an entry exactly."""
    from ioclake.functions.canonical import canonical_ipv4, canonical_ipv6

    entries = broadcast_if_small(_entries(allowlist, "ip")).select(F.col("value").alias("_entry"))
    canon = F.when(F.col("type") == "ipv4", F.when(F.col("value").rlike(r"^\S+$"), canonical_ipv4("value"))).when(
        F.col("type") == "ipv6", canonical_ipv6(F.when(F.col("type") == "ipv6", F.col("value")))
    )
    t = indicators.withColumn("_canon", canon)
    return t.join(entries, t._canon == entries._entry, "left_anti").drop("_canon")


def allow_domains(indicators: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Drop domain rows equal to an entry or below it, ignoring case.

    Each domain is expanded into its label suffixes (a.b.c -> a.b.c, b.c, c),
    which turns 'equal or subdomain' into an equi-join against the entries.
    """
    entries = broadcast_if_small(
        _entries(allowlist, "domain").select(F.lower("value").alias("_suffix")).distinct()
    )
    dom = indicators.where(F.col("type") == "domain").select("id", F.lower("value").alias("_v"))
    labels = F.split("_v", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    exp = dom.select("id", F.explode(F.array_union(F.array("_v"), suffixes)).alias("_suffix"))
    hits = exp.join(entries, "_suffix", "left_semi").select("id").distinct()
    return indicators.join(hits, "id", "left_anti")


def allow_urls(indicators: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Drop URL rows that start with an entry, byte for byte.

    Entries are grouped by length; each URL is cut to every entry length and
    equi-joined, so the cost is (#distinct lengths) per URL, not (#entries).
    """
    entries = _entries(allowlist, "url_prefix").select(F.col("value").alias("_p"))
    entries = broadcast_if_small(entries.select("_p", F.length("_p").alias("_len")))
    lengths = broadcast_if_small(entries.select("_len").distinct(), 10_000)
    urls = indicators.where(F.col("type") == "url").select("id", "value")
    cut = urls.join(lengths, F.length("value") >= F.col("_len")).select(
        "id", "_len", F.substring("value", 1, F.col("_len")).alias("_p")
    )
    hits = cut.join(entries, ["_len", "_p"], "left_semi").select("id").distinct()
    return indicators.join(hits, "id", "left_anti")


def url_host(url_col: F.Column) -> F.Column:
    """Host of a URL: authority without userinfo and port, brackets removed for IPv6."""
    auth = F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    hostport = F.regexp_extract(auth, r"([^@]*)$", 1)
    bracketed = F.regexp_extract(hostport, r"^\[([^\]]*)\]", 1)
    plain = F.regexp_replace(hostport, r":[0-9]*$", "")
    return F.when(hostport.startswith("["), bracketed).otherwise(plain)


def url_host_links(indicators: DataFrame) -> DataFrame:
    """Link URL indicators to stored domain/IP indicators equal to their host."""
    urls = indicators.where(F.col("type") == "url").select(F.col("id").alias("url_id"), url_host(F.col("value")).alias("host"))
    targets = indicators.where(F.col("type").isin("domain", "ipv4", "ipv6")).select(
        F.col("value").alias("host"), F.col("id").alias("linked_id"), F.col("type").alias("linked_type")
    )
    return urls.where(F.col("host") != "").join(targets, "host").select("url_id", "host", "linked_id", "linked_type")


def screen_urls(urls: DataFrame, resolutions: DataFrame, allow_http: bool = False) -> DataFrame:
    """Egress decision per distinct URL from its scheme, host and DNS answers."""
    u = urls.select("url").distinct()
    scheme = F.lower(F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    host = F.lower(url_host(F.col("url")))
    u = u.select("url", scheme.alias("scheme"), host.alias("host"))
    from ioclake.functions.ipaddr import ip_bits, ip_version

    res = resolutions.select(F.lower("host").alias("host"), "address")
    # An IP-literal host is its own address.
    literal = u.select("host", F.col("host").alias("address")).where(ip_bits(F.col("host")).isNotNull())
    addrs = res.unionByName(literal).withColumn("_bits", ip_bits(F.col("address"))).withColumn(
        "_ver", ip_version(F.col("address"))
    )
    per_host = addrs.groupBy("host").agg(
        F.count(F.col("address")).alias("n_addr"),
        F.bool_or(F.col("_bits").isNotNull() & bits_in(F.col("_bits"), F.col("_ver"), DENIED_NETWORKS)).alias("denied"),
    )
    j = u.join(per_host, "host", "left")
    reason = (
        F.when(~F.col("scheme").isin("http", "https"), F.lit("scheme"))
        .when((F.col("scheme") == "http") & F.lit(not allow_http), F.lit("plain_http"))
        .when(F.col("host") == "", F.lit("no_host"))
        .when(F.coalesce(F.col("n_addr"), F.lit(0)) == 0, F.lit("unresolved"))
        .when(F.col("denied"), F.lit("denied_address"))
    )
    return j.select("url", reason.isNull().alias("allowed"), reason.alias("reason"))


# ---------------------------------------------------------------- table jobs


def run_ip_network_membership(spark: SparkSession, root: str) -> DataFrame:
    return ip_network_membership(read(spark, root, "host_resolutions"), read(spark, root, "ip_networks"))


def run_tag_country(spark: SparkSession, root: str) -> DataFrame:
    return tag_country(read(spark, root, "indicators"), read(spark, root, "ip_networks")).select("id", "tags")


def run_tag_asn(spark: SparkSession, root: str) -> DataFrame:
    return tag_asn(read(spark, root, "indicators"), read(spark, root, "ip_networks")).select("id", "tags")


def run_country_exposure(spark: SparkSession, root: str) -> DataFrame:
    return country_exposure(read(spark, root, "indicators"), read(spark, root, "ip_networks"))


def run_drop_private_ips(spark: SparkSession, root: str) -> DataFrame:
    return drop_private_ips(read(spark, root, "indicators")).select("id", "type", "value")


def run_allow_ips(spark: SparkSession, root: str) -> DataFrame:
    return allow_ips(read(spark, root, "indicators"), read(spark, root, "allowlist_entries")).select("id", "type", "value")


def run_allow_domains(spark: SparkSession, root: str) -> DataFrame:
    return allow_domains(read(spark, root, "indicators"), read(spark, root, "allowlist_entries")).select("id", "type", "value")


def run_allow_urls(spark: SparkSession, root: str) -> DataFrame:
    return allow_urls(read(spark, root, "indicators"), read(spark, root, "allowlist_entries")).select("id", "type", "value")


def run_url_host_links(spark: SparkSession, root: str) -> DataFrame:
    return url_host_links(read(spark, root, "indicators"))


def run_screen_urls(spark: SparkSession, root: str, allow_http: bool = False) -> DataFrame:
    ind = read(spark, root, "indicators").where(F.col("type") == "url").select(F.col("value").alias("url"))
    src = read(spark, root, "feed_sources").select("url")
    return screen_urls(ind.unionByName(src), read(spark, root, "host_resolutions"), allow_http)

"""IP address parsing and CIDR containment joins."""

from functools import cached_property

from pyspark.sql import DataFrame

from watchfloor.functions.addresses import ipv4_to_hex, ipv6_to_hex
from watchfloor.functions.sql import array_of, named
from watchfloor.functions.text import replace_matches
from watchfloor.operators.lookup import LookupTable
from watchfloor.operators.rows import with_columns_evaluated_once

# The columns that describe a network: CIDR notation, prefix length, first and last address in hex.
NETWORK_COLUMNS = ("network_address", "prefix_length", "first_digits", "last_digits")

# Broadcasting an index of a few thousand networks is cheaper than starting a shuffle.
_SMALL_INDEX_BYTES = 1024 * 1024


def with_ip_digits(df: DataFrame, ip_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the address in ``ip_col`` as hex, or null if it is invalid."""
    hex_expr = f"if(contains({ip_col}, ':'), _ipv6, {ipv4_to_hex(ip_col)})"
    return with_columns_evaluated_once(
        _with_ipv6_digits(df, ip_col), **{output_col: hex_expr}
    ).drop("_ipv6")


class NetworkIndex:
    """An index for containment joins, built from networks with the ``NETWORK_COLUMNS``.

    Each network is indexed by a *prefix key* (``_stem``), the whole bytes of its prefix:
    ``192.0.2.128/25`` has the key ``192.0.2``. An address is equi-joined on its own prefix key for
    each indexed length, and at most 255 distinct networks share a key. A valid IPv4 address has
    only one string form, so its keys are substrings and only the few matching addresses are parsed.

    A broadcast goes through the driver again for every micro-batch of every stream, so unless the
    index is small, only the key hashes are broadcast. Rows without a matching hash are filtered out
    before the remaining rows are shuffled and joined to the networks.
    """

    def __init__(self, networks_df: DataFrame):
        indexed_df = networks_df.selectExpr(
            "*",
            *named(
                _address="substring_index(network_address, '/', 1)",
                _ipv6="if(length(first_digits) = 32, first_digits, NULL)",
                _bytes="int(prefix_length DIV 8)",
            ),
        ).selectExpr(
            "* EXCEPT (network_address, prefix_length, _address, _ipv6)",
            *named(_stem=_prefix_key("_address")),
        )
        self._networks = LookupTable.of(
            indexed_df, stems="collect_set(struct(length(first_digits), _bytes))"
        )

    @property
    def is_empty(self) -> bool:
        return self._networks.is_empty

    def join(self, df: DataFrame, ip_col: str) -> DataFrame:
        """Join each row to every network that contains the address in ``ip_col``."""
        if self._is_small or self._stem_hashes.fits_broadcast:
            return self._probe(df, ip_col)
        # Deduplicate first so that each address is shuffled only once per prefix key length.
        matches_df = self._probe(df.select(ip_col).distinct(), ip_col)
        return LookupTable.of(matches_df).join(df, [ip_col])

    @property
    def _is_small(self) -> bool:
        size_bytes = self._networks.figures["size_bytes"] or 0
        return self._networks.fits_broadcast and size_bytes <= _SMALL_INDEX_BYTES

    @cached_property
    def _stem_hashes(self) -> LookupTable:
        return LookupTable.of(self._networks.rows.selectExpr("hash(_stem) AS _hash"))

    def _with_networks(self, probe_df: DataFrame) -> DataFrame:
        """Join each probe row to its candidate networks on the prefix key ``_stem``."""
        if self._is_small or not self._stem_hashes.fits_broadcast:
            return self._networks.join(probe_df, ["_stem"])
        hashed_df = probe_df.selectExpr("*", "hash(_stem) AS _hash")
        filtered_df = self._stem_hashes.join(hashed_df, ["_hash"], "left_semi").drop(
            "_hash"
        )
        # No other operator shares this shuffle, so AQE can split a skewed prefix key.
        return filtered_df.join(self._networks.rows.hint("merge"), "_stem")

    def _probe(self, df: DataFrame, ip_col: str) -> DataFrame:
        key_lengths = sorted(self._networks.figures["stems"])
        ipv4_lengths, ipv6_lengths = (
            array_of(
                str(length) for hex_width, length in key_lengths if hex_width == width
            )
            for width in (8, 32)
        )
        # Keep the key non-nullable, or the join's null check would evaluate it a second time.
        key_expr = f"coalesce({_prefix_key(ip_col)}, 'none')"
        probe_df = (
            _with_ipv6_digits(df, ip_col)
            .selectExpr(
                "*",
                f"explode(cast(nvl2(_ipv6, {ipv6_lengths}, {ipv4_lengths}) AS array<int>)) AS _bytes",
            )
            .selectExpr("* EXCEPT (_bytes)", f"{key_expr} AS _stem")
        )
        candidates_df = self._with_networks(probe_df)
        return (
            with_columns_evaluated_once(
                candidates_df, _digits=f"coalesce(_ipv6, {ipv4_to_hex(ip_col)})"
            )
            .filter("_digits >= first_digits AND _digits <= last_digits")
            .drop("_stem", "_bytes", "_ipv6", "_digits", "first_digits", "last_digits")
        )


def _prefix_key(ip_col: str) -> str:
    """Build SQL for an address's first ``_bytes`` bytes. A leading colon marks IPv6 keys."""
    return f"nvl2(_ipv6, ':' || left(_ipv6, 2 * _bytes), substring_index({ip_col}, '.', _bytes))"


def _with_ipv6_digits(df: DataFrame, ip_col: str) -> DataFrame:
    """Add the hex column ``_ipv6``. A trailing dotted quad is parsed as the last two groups."""
    is_ipv6 = f"contains({ip_col}, ':')"
    quad_hex = ipv4_to_hex(f"substring_index({ip_col}, ':', -1)")
    prefix = replace_matches(ip_col, r"(?<=:)[^:]++\z", "")
    groups_expr = (
        f"nvl2(_quad, concat({prefix}, left(_quad, 4), ':', right(_quad, 4)), {ip_col})"
    )
    normalized_df = df.selectExpr(
        "*", *named(_quad=f"if({is_ipv6}, {quad_hex}, NULL)", _groups=groups_expr)
    )
    hex_expr = f"if({is_ipv6}, {ipv6_to_hex('_groups')}, NULL)"
    return with_columns_evaluated_once(normalized_df, _ipv6=hex_expr).drop(
        "_quad", "_groups"
    )

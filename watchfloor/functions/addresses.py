"""IPv4 and IPv6 arithmetic in native expressions.

An address is handled as its *digits*: 8 or 32 upper-case hexadecimal digits. Digits of one length
compare as the addresses do, so a network is simply its first and its last digits.
"""

from ipaddress import ip_network

from watchfloor.functions.sql import literal
from watchfloor.functions.text import matches, replace_matches

# Private, loopback, link-local and carrier-grade NAT space.
PRIVATE_NETWORKS = (
    "10.0.0.0/8",
    "172.16.0.0/12",
    "192.168.0.0/16",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "100.64.0.0/10",
    "::1/128",
    "fc00::/7",
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_FEWER_THAN_EIGHT_HEXTETS = "(?!(?::*+[^:]++){8})"
_IPV6 = rf"\A(?:{_HEXTET}(?::{_HEXTET}){{7}}|{_FEWER_THAN_EIGHT_HEXTETS}{_HEXTETS}::{_HEXTETS})\z"


def ipv4_to_hex(text: str) -> str:
    """The digits of four dotted numbers without leading zeros, else null."""
    octets = (
        f"substring_index(substring_index({text}, '.', {n}), '.', -1)"
        for n in (1, 2, 3, 4)
    )
    value = " | ".join(
        f"shiftleft(bigint({octet}), {bits})"
        for octet, bits in zip(octets, (24, 16, 8, 0))
    )
    return f"if({matches(text, _IPV4)}, lpad(hex({value}), 8, '0'), NULL)"


def ipv6_to_hex(text: str) -> str:
    """The digits of colon-separated hexadecimal groups in any case and compression, else null."""
    zero_groups = f"repeat('0:', 8 - regexp_count({text}, '[^:]+'))"
    padded = replace_matches(
        f"replace({text}, '::', ':' || {zero_groups})", "[^:]+", "000$0"
    )
    last_four_of_each = replace_matches(padded, ":|[^:](?=[^:]{4})", "")
    return f"if({matches(text, _IPV6)}, hex(unhex({last_four_of_each})), NULL)"


def first_in_network(digits: str, prefix_length: str) -> str:
    """``digits`` with all bits after the prefix cleared."""
    return _fill_host_bits(digits, prefix_length, "& ~", "0")


def last_in_network(digits: str, prefix_length: str) -> str:
    """``digits`` with all bits after the prefix set."""
    return _fill_host_bits(digits, prefix_length, "|", "F")


def format_address(digits: str) -> str:
    """The usual form: dotted, or by RFC 5952 with ``::`` for the first longest run of zeros."""
    octets = ", ".join(
        f"conv(substr({digits}, {start}, 2), 16, 10)" for start in (1, 3, 5, 7)
    )
    groups = replace_matches(f"translate({digits}, 'ABCDEF', 'abcdef')", "....", ":$0")
    fenced = f"{replace_matches(groups, ':0{1,3}', ':')} || ':'"
    longest_run = f"array_max(regexp_extract_all({fenced}, ':(?:0:){{2,}}', 0))"
    shortened = (
        f"coalesce(array_join(split({fenced}, {longest_run}, 2), '::'), {fenced})"
    )
    unfenced = replace_matches(shortened, r"\A:(?!:)|(?<!:):\z", "")
    return f"if(length({digits}) = 8, concat_ws('.', {octets}), {unfenced})"


def overlaps_private_space(first: str, last: str) -> str:
    """Whether the addresses from ``first`` to ``last`` include one of ``PRIVATE_NETWORKS``."""
    overlaps = []
    for private in map(ip_network, PRIVATE_NETWORKS):
        low, high = (
            address.packed.hex().upper() for address in (private[0], private[-1])
        )
        overlaps.append(
            f"{first} <= {literal(high)} AND {last} >= {literal(low)}"
            f" AND length({first}) = {len(low)}"
        )
    return f"({' OR '.join(overlaps)})"


def _fill_host_bits(digits: str, prefix_length: str, operator: str, filler: str) -> str:
    whole_digits = f"{prefix_length} DIV 4"
    host_bits = f"shiftright(15, {prefix_length} % 4)"
    split_digit = f"instr('123456789ABCDEF', substr({digits}, {whole_digits} + 1, 1))"
    prefix = (
        f"left({digits}, {whole_digits}) || hex({split_digit} {operator} {host_bits})"
    )
    return f"rpad({prefix}, length({digits}), '{filler}')"

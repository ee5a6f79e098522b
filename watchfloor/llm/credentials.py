"""Detect secrets in text and classify them by ownership, using built-in Spark functions.

A credential published by many owners is treated as a documentation example; a high-entropy one
with a single owner is probably live. Only hashes of the values are shuffled, and the values never
appear in the output.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from watchfloor.functions.sql import (
    array_of,
    literal,
    named_aggregates,
    named,
    struct_of,
    case_of,
)
from watchfloor.llm.frames import DOCUMENT_KEY, salted_join
from watchfloor.storage.scratch import materialize_to_parquet


@dataclass(frozen=True)
class Detector:
    """A regex rule whose capture group ``value`` must have at least ``min_length`` characters."""

    pattern: str
    value: int = 0
    min_length: int = 0


# Known secret formats, reported regardless of ownership.
SECRET_FORMATS = {
    "assign": Detector(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value=2,
        min_length=12,
    ),
    "access": Detector(r"AKIA[A-Z0-9]{14,}"),
    "hex": Detector(r"[0-9a-f]{16,}"),
}
# Add a fallback for other long key-like strings, reported only when classified as live.
_DETECTORS = SECRET_FORMATS | {
    "opaque": Detector(r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}")
}
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{6}|123456"
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying a value as ``example``, ``live`` or otherwise ``unclear``.

    An example meets both example thresholds or matches a placeholder pattern. A live value meets
    both live thresholds and contains both letters and digits.

    Attributes:
        example_owners: Minimum number of owners for an example.
        example_repositories: Minimum number of repositories for an example.
        live_owners: Maximum number of owners for a live value.
        live_entropy: Minimum entropy for a live value, in bits per character.
    """

    example_owners: int = 3
    example_repositories: int = 5
    live_owners: int = 1
    live_entropy: float = 3.0


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Scan documents for secrets and return ``doc_id`` and ``findings`` for each input row.

    Findings are sorted by start offset, then in ``SECRET_FORMATS`` order. Each has a ``kind``, the
    code point offsets ``start``, ``value_start`` and ``stop`` (exclusive), the corpus-wide
    ``n_repositories`` and ``n_owners`` of its value, and a ``verdict``.

    Null or empty text has no findings. A null owner or repository counts as one distinct value.
    Duplicate rows do not affect the counts and are preserved in the output. Other columns are
    ignored, and empty input produces empty output.

    Args:
        repository: A SQL expression over ``docs`` that identifies a repository within an owner.
        owner: A SQL expression over ``docs`` that identifies the owner.
    """
    scanned = materialize_to_parquet(_run_detectors(docs, repository, owner))
    candidates = materialize_to_parquet(_extract_candidates(scanned))
    ownership_counts = (
        candidates.groupBy("secret", "owner")
        .agg(*named_aggregates(repositories="count(DISTINCT struct(repository))"))
        .groupBy("secret")
        .agg(*named_aggregates(n_repositories="sum(repositories)", n_owners="count(*)"))
    )
    verdict = f"""CASE WHEN placeholder OR (n_owners >= {thresholds.example_owners}
                            AND n_repositories >= {thresholds.example_repositories}) THEN 'example'
                       WHEN n_owners <= {thresholds.live_owners} AND mixed
                            AND entropy >= {thresholds.live_entropy} THEN 'live'
                       ELSE 'unclear' END"""
    first_detector = "min(turn) OVER (PARTITION BY doc, value_start, stop)"
    finding = (
        "struct(kind, start, value_start, stop, n_repositories, n_owners, verdict)"
    )
    doc_findings = (
        salted_join(candidates, ownership_counts, ["secret"], "doc, start")
        .repartition("doc")
        .selectExpr("*", *named(verdict=verdict, first_turn=first_detector))
        .filter("kind != 'opaque' OR (verdict = 'live' AND turn = first_turn)")
        .groupBy("doc")
        .agg(
            *named_aggregates(
                found=f"sort_array(collect_set(struct(start, turn, {finding} AS finding)))"
            )
        )
    )
    joined = scanned.select("doc").join(doc_findings, "doc", "left")
    return joined.selectExpr(
        "doc.doc_id", "coalesce(found.finding, array()) AS findings"
    )


def _run_detectors(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Run all detectors in one pass, returning each row's matches and preceding gap lengths."""

    def build_scan_expr(kind: str, detector: Detector) -> str:
        pattern = literal(detector.pattern)
        value = f"regexp_extract(match, {pattern}, {detector.value})"
        matches = f"""transform(regexp_extract_all(text, {pattern}, 0),
                                match -> transform(array({value}), value -> {_match_features()})[0])"""
        gaps = f"transform(split(text, {pattern}), gap -> length(gap))"
        scan_result = struct_of(kind=literal(kind), matches=matches, gaps=gaps)
        return f"if(text RLIKE {pattern}, {scan_result}, NULL)"

    scans = array_of(
        build_scan_expr(kind, detector) for kind, detector in _DETECTORS.items()
    )
    return docs.selectExpr(
        *named(doc=DOCUMENT_KEY, repository=repository, owner=owner, scans=scans)
    )


def _match_features() -> str:
    """Build a SQL struct of features derived from a ``match`` and its ``value``."""
    char_freqs = """transform(array_distinct(regexp_extract_all(value, '.', 0)),
                          letter -> 1 - length(replace(value, letter)) / length(value))"""
    return struct_of(
        size="length(match)",
        value_size="length(value)",
        secret="unhex(sha2(value, 256))",
        entropy=f"aggregate({char_freqs}, 0D, (bits, share) -> bits - share * log2(share))",
        mixed="value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'",
        placeholder=f"value RLIKE {literal(_PLACEHOLDER)}",
    )


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per match whose value meets the detector's minimum length.

    Offsets are computed from the running sum of gap and match lengths.
    """
    matches = (
        scanned.selectExpr(
            "doc", "repository", "owner", "posexplode(scans) AS (turn, scan)"
        )
        .filter("scan IS NOT NULL")
        .distinct()
        .selectExpr(
            "* EXCEPT (scan)",
            "scan.kind",
            "posexplode(arrays_zip(scan.matches, scan.gaps)) AS (number, step)",
        )
        .filter("step.matches IS NOT NULL")
        .selectExpr("* EXCEPT (step)", "step.matches.*", "step.gaps AS gap")
    )
    running_window = Window.partitionBy("doc", "repository", "owner", "turn").orderBy(
        "number"
    )
    min_length = case_of(
        "kind", {kind: str(d.min_length) for kind, d in _DETECTORS.items()}
    )
    return (
        matches.withColumn("stop", expr("sum(gap + size)").over(running_window))
        .filter(f"value_size >= {min_length}")
        .selectExpr("*", *named(start="stop - size", value_start="stop - value_size"))
    )

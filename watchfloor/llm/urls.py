"""URL filtering by rules and a learned tree of path templates, using built-in Spark functions.

Each host's paths form a prefix tree with page and label counts at the leaves. Numbers and ids
become placeholders, large groups of rare siblings become the wildcard ``{*}``, and nodes whose
labels do not differ significantly from their siblings' merge into the branch ``{~}``. A template
is blocked if its purity (fraction of blocked labels, smoothed towards its ancestors') is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import (
    array_of,
    literal,
    named_aggregates,
    named,
    struct_of,
)
from watchfloor.llm.frames import salted_join, with_group_totals
from watchfloor.storage.scratch import materialize, materialize_with_metrics

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PLACEHOLDERS = {
    r"(?<![0-9A-Za-z])[0-9a-fA-F][0-9a-fA-F-]{15,}+": "{id}",
    r"[0-9]+": "{n}",
}
_OUTCOMES = ("blocked", "allowed", "unlabelled")
_OUTCOME_AGGREGATES = {outcome: f"sum({outcome})" for outcome in _OUTCOMES}
# Chi-square critical value for two degrees of freedom at p = 0.05.
_CHI_SQUARE_THRESHOLD = 5.99


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalizing paths into templates and classifying them.

    Attributes:
        rare_pages: Maximum number of pages under a segment for it to count as rare.
        min_variants: Minimum number of rare siblings to collapse into a wildcard.
        smoothing: Weight of the parent's purity in its child's, as a pseudo-count of labels.
        min_purity: Minimum smoothed fraction of blocked labels for a template to be blocked.
    """

    rare_pages: int = 3
    min_variants: int = 8
    smoothing: float = 4.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The longest matching rule wins, and block wins ties. Unmatched pages are blocked if their
    template reaches ``min_purity`` and has a blocked label of its own. A null URL or one without
    ``://`` gets an empty host and path. Duplicate rows are each counted and returned. Other columns
    are ignored, and empty input gives empty output.

    Args:
        label: A boolean SQL expression over ``pages``, true for unwanted and null for unreviewed
            pages. Missing labels fall back to the matching rule's verdict.

    Returns:
        Per row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.
    """
    parsed = materialize(_parse_pages(pages, rules, label or "boolean(NULL)"))
    shapes = materialize(
        parsed.groupBy("host", "shape").agg(
            *named_aggregates(**_OUTCOME_AGGREGATES, template="shape")
        )
    )
    changed = True
    while changed:
        shapes, changed = _generalize_paths(shapes, settings)
    purities = materialize(_compute_purities(shapes, settings.smoothing))
    learned_verdict = (
        f"if(any_blocked AND purity >= {settings.min_purity}, 'block', 'allow')"
    )
    return salted_join(parsed, purities, ["host", "shape"], "page_id, path").selectExpr(
        "page_id",
        "host",
        "path",
        *named(rule="rule.name", verdict=f"coalesce(rule.verdict, {learned_verdict})"),
        "template",
        "purity",
    )


def _parse_pages(pages: DataFrame, rules: Sequence[Rule], label: str) -> DataFrame:
    """Return each page's URL parts, ``rule``, normalized path ``shape`` and one-hot outcome."""
    host, path = (
        f"coalesce(regexp_extract(url, {literal(_HOST_AND_PATH_PATTERN)}, {group}), '')"
        for group in (1, 2)
    )
    shape = "path"
    for pattern, placeholder in _PLACEHOLDERS.items():
        shape = f"regexp_replace({shape}, {literal(pattern)}, {literal(placeholder)})"
    is_blocked = "coalesce(label, rule.verdict = 'block')"
    return (
        pages.selectExpr(
            "page_id",
            *named(
                host=f"translate({host}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')",
                path=path,
                label=label,
            ),
        )
        .selectExpr("*", *named(rule=_longest_matching_rule(rules), shape=shape))
        .selectExpr(
            "* EXCEPT (label)",
            *named(
                blocked=f"int({is_blocked} IS TRUE)",
                allowed=f"int({is_blocked} IS FALSE)",
                unlabelled=f"int({is_blocked} IS NULL)",
            ),
        )
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> str:
    candidates = [struct_of(length="-1", verdict="string(NULL)", name="string(NULL)")]
    for rule in rules:
        name = rule.host + rule.path
        is_match = (
            f"endswith('.' || host, {literal('.' + rule.host.lower())})"
            f" AND startswith(path, {literal(rule.path)})"
        )
        entry = struct_of(
            length=str(len(name)), verdict=literal(rule.verdict), name=literal(name)
        )
        candidates.append(f"if({is_match}, {entry}, NULL)")
    return f"array_max({array_of(candidates)})"


def _expand_ancestor_nodes(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per node on its path, with totals as ``node_<outcome>``.

    Paths start with a slash, so depth 0 has an empty segment and represents the host.
    """

    def node_key(depth: str) -> str:
        prefix = f"substring_index(template, '/', {depth})"
        return f"unhex(md5(concat_ws('/', host, string({depth}), {prefix})))"

    nodes = shapes.selectExpr(
        "*", "posexplode(split(template, '/')) AS (depth, segment)"
    ).selectExpr(
        *named(
            leaf="unhex(md5(host || shape))",
            node=node_key("depth + 1"),
            parent=node_key("depth"),
            origin="if(depth = 0, struct(host, shape, template), NULL)",
        ),
        "depth",
        "segment",
        *_OUTCOMES,
    )
    sums = {f"node_{outcome}": outcome for outcome in _OUTCOMES}
    return with_group_totals(nodes, ["node"], "leaf", **sums, node_leaves="1")


def _generalize_paths(
    shapes: DataFrame, settings: TreeSettings
) -> tuple[DataFrame, bool]:
    """Generalize each path's shallowest eligible segment, and report whether any path changed.

    The children of merged branches become siblings and are compared in the next pass.
    """
    is_rare = f"({' + '.join(f'node_{outcome}' for outcome in _OUTCOMES)} <= {settings.rare_pages})"
    node_stats = with_group_totals(
        materialize(_expand_ancestor_nodes(shapes)),
        ["parent"],
        "leaf",
        **{f"parent_{outcome}": outcome for outcome in _OUTCOMES},
        rare_children=f"if({is_rare}, 1 / node_leaves, 0)",
    )
    change = f"""CASE WHEN depth = 0 OR segment IN ('{{*}}', '{{~}}') THEN NULL
                      WHEN {is_rare} AND round(rare_children) >= {settings.min_variants} THEN '{{*}}'
                      WHEN {_chi_square()} < {_CHI_SQUARE_THRESHOLD} THEN '{{~}}' END"""
    template = """array_join(transform(split(origin.template, '/'),
        (segment, depth) -> if(depth = topmost.depth, topmost.change, segment)), '/')"""
    rewritten = (
        node_stats.withColumn("change", expr(change))
        .groupBy("leaf", *_OUTCOMES)
        .agg(
            *named_aggregates(
                origin="max(origin)",
                topmost="min(struct(depth, change)) FILTER (WHERE change IS NOT NULL)",
            )
        )
        .selectExpr(
            "origin.host",
            "origin.shape",
            *_OUTCOMES,
            "topmost",
            *named(template=template),
        )
    )
    shapes, metrics = materialize_with_metrics(rewritten, changed="count(topmost)")
    return shapes.drop("topmost"), metrics["changed"] > 0


def _chi_square() -> str:
    """Build SQL for the chi-square of a node's outcomes against its pooled siblings'.

    The result is null for a node without siblings.
    """
    node_total, parent_total = (
        f"double({' + '.join(f'{level}_{outcome}' for outcome in _OUTCOMES)})"
        for level in ("node", "parent")
    )
    deviations = " + ".join(
        f"pow(node_{kind} * {parent_total} - parent_{kind} * {node_total}, 2) / greatest(parent_{kind}, 1)"
        for kind in _OUTCOMES
    )
    return f"try_divide({deviations}, {node_total} * ({parent_total} - {node_total}))"


def _compute_purities(shapes: DataFrame, smoothing: float) -> DataFrame:
    """Return each shape's template and purity, smoothed top-down from a prior of 0.5."""
    # Append a terminator that no path contains to count a template separately from its descendants.
    terminated = shapes.withColumn("template", expr("template || '/#'"))
    path = "sort_array(collect_list(struct(depth, node_blocked AS bad, node_allowed AS good)))"
    # Skip nodes with the same label counts as their parent, since they add no evidence.
    smoothed = f"""aggregate(
        array_distinct(transform(path, node -> struct(node.bad, node.good))), 0.5D,
        (above, node) -> (node.bad + {smoothing} * above) / (node.bad + node.good + {smoothing}))"""
    return (
        _expand_ancestor_nodes(terminated)
        .groupBy("leaf")
        .agg(*named_aggregates(origin="max(origin)", path=path))
        .selectExpr(
            "origin.host",
            "origin.shape",
            *named(
                template="substring_index(origin.template, '/#', 1)",
                purity=smoothed,
                any_blocked="element_at(path, -1).bad > 0",
            ),
        )
    )

"""Queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Texts and
token lists are reported as digests, so that two runs over a large corpus are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import named, is_in
from watchfloor.llm.credentials import SECRET_FORMATS, scan_secrets
from watchfloor.llm.decontamination import flag_contamination
from watchfloor.llm.language import LanguageModel
from watchfloor.llm.lines import remove_frequent_lines
from watchfloor.llm.pieces import default_model_path, round_trip
from watchfloor.llm.simhash import near_duplicate_groups
from watchfloor.llm.substrings import remove_repeated_passages
from watchfloor.llm.toxicity import ToxicityModel
from watchfloor.llm.urls import Rule, classify_urls
from watchfloor.llm.vector_search import PivotIndex, quantize

# Hold out 20% of the documents from training to measure accuracy.
HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_expr = "lpad(lower(hex(fingerprint)), 16, '0')"
    return groups.selectExpr("doc_id", *named(fingerprint=hex_expr), "component_id")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents"), default_model_path()
    ).selectExpr(
        "doc_id",
        *named(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(concat_ws(',', CAST(ids AS array<string>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words, and return word counts and text digests."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and return line counts and text digests."""
    cleaned = remove_frequent_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the best match and its word range."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = "get(matches, 0)"
    return flag_contamination(docs, items).selectExpr(
        "doc_id",
        "contaminated",
        "similarity",
        *named(
            n_items="size(matches)",
            item_id=f"{best_match}.item_id",
            start_word=f"{best_match}.start",
            stop_word=f"{best_match}.stop",
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = ToxicityModel.fit(docs, labels.filter(f"NOT ({HOLDOUT_FILTER})")).score(
        docs
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_FILTER} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "evidence",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return PivotIndex.of(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``, falling back to templates learned from those rules."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(f"NOT ({HOLDOUT_FILTER})")).predict(
        docs
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's known-format secrets, plus single-owner values as kind ``live``.

    Each document is treated as a repository, and its source as the owner.
    """

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, f -> concat_ws(':', f.kind, f.start, f.stop)))"

    def count_findings(condition: str) -> str:
        return f"bigint(size(filter(findings, f -> {condition})))"

    known_findings = f"filter(findings, f -> {is_in('f.kind', SECRET_FORMATS)})"
    # Several formats can match the same value. Encode ranges as strings for hash-based deduplication.
    live_ranges = """array_distinct(transform(filter(findings, f -> f.verdict = 'live'),
                                       f -> f.value_start || ':' || f.stop))"""
    spans = f"""sort_array(
        transform({known_findings}, (f, turn) -> struct(f.start AS start, turn, f.kind AS kind, f.stop))
        || transform({live_ranges}, ends -> struct(
            bigint(split_part(ends, ':', 1)) AS start, size(findings) AS turn, 'live' AS kind,
            bigint(split_part(ends, ':', 2)) AS stop)))"""
    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *named(
            **{
                f"n_{kind}": count_findings(f"f.kind = '{kind}'")
                for kind in SECRET_FORMATS
            },
            base_sha256=f"sha2({format_spans(known_findings)}, 256)",
            spans=format_spans(spans),
            n_live=f"bigint(size({live_ranges}))",
            n_example=count_findings("f.verdict = 'example'"),
        ),
    )

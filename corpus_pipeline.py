"""Five-stage pipeline from raw documents to token IDs, materialized to Parquet after each stage.

Each stage takes the Spark session, the previous stage's output and the source table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from watchfloor.llm.decontamination import flag_contamination
from watchfloor.llm.language import LanguageModel, filter_by_language
from watchfloor.llm.lines import remove_frequent_lines
from watchfloor.llm.pieces import default_model_path, round_trip
from watchfloor.llm.queries import read_table
from watchfloor.llm.simhash import drop_near_duplicates
from watchfloor.storage.scratch import materialize_to_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a language learned from the ``lang`` labels.

    Texts that are null, empty or contain no letters are dropped. If no document has a language
    label, every document containing a letter is kept.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``.

    No rows are dropped; null or boilerplate-only texts become empty strings.
    """
    cleaned_df = remove_frequent_lines(
        docs.selectExpr("struct(* EXCEPT (text)) AS row", "text")
    )
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    return cleaned_df.select(*(row[name].alias(name) for name in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the lowest ID in each cluster.

    All blank texts belong to the same cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    nested_df = docs.selectExpr("struct(*) AS row", "doc_id", "text")
    flagged_df = flag_contamination(nested_df, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and whether they decode back to the original text.

    Null texts are treated as empty strings.
    """
    return round_trip(docs, default_model_path()).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_frequent_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return token IDs for the documents that pass all stages. Empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs

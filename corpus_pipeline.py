"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last returns only ``DOCUMENT_COLUMNS``. All stages handle nulls, duplicate rows, very long texts
and empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.decontamination import drop_contaminated
from skirmish.llm.near_duplicates import drop_near_duplicates
from skirmish.llm.quality import fit_quality_model, score_quality
from skirmish.llm.stage_store import StageStore, table_fingerprint, value_fingerprint
from skirmish.llm.substrings import remove_repeats
from skirmish.llm.tokenization import encode_documents, read_vocabulary
from skirmish.sources.storage import new_run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    The tree-based quality model is trained on the labelled documents in ``data_dir``.
    """
    model = fit_quality_model(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        spark.read.parquet(f"{data_dir}/labels.parquet"),
    )
    scored_docs = score_quality(docs.select(DOCUMENT_COLUMNS), model)
    return scored_docs.filter(F.col("kept")).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Texts with no words, including nulls, count as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every repeated 35-word sequence and drop documents that lose all their words.

    ``n_chars`` is recomputed for shortened texts. Other rows, including null texts, are unchanged.
    """
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        remove_repeats(docs.select(DOCUMENT_COLUMNS))
        .filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``data_dir``. Null texts are kept."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``ids`` and ``n_tokens``. Null texts have no ids."""
    encoded = encode_documents(docs, read_vocabulary())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_tokens),
]


def _extra_input_fingerprints(
    spark: SparkSession, stage: str, data_dir: str
) -> list[str]:
    """Return fingerprints of a stage's inputs other than the documents passed to it."""
    if stage == "sentencepiece":
        return [value_fingerprint(read_vocabulary())]
    tables = {"quality_rules": ["labels"], "decontamination": ["benchmark"]}.get(
        stage, []
    )
    return [
        table_fingerprint(spark.read.parquet(f"{data_dir}/{name}.parquet"))
        for name in tables
    ]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Each stage's output is written to Parquet, read back for the next stage, and available later via
    ``StageStore.current``. A rerun with the same ``output_dir`` recomputes a stage only if no
    stored result matches its inputs (documents, labels, benchmark or tokenizer).
    """
    store = StageStore(spark, output_dir or new_run_dir(spark, "corpus"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        fingerprints = [
            table_fingerprint(docs),
            *_extra_input_fingerprints(spark, name, data_dir),
        ]
        docs = store.result(name, fingerprints, partial(stage, spark, docs, data_dir))
    return docs

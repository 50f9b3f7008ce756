"""Queries that run the text operators with production parameters on a directory of tables.

Most queries take ``(spark, data_dir)``; those whose inputs have no fixed path in that directory
take DataFrames. Queries expressible in SQL have a DuckDB equivalent in ``sql/<name>.sql``.
"""

from hashlib import sha256
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.llm.conversation_repair import COUNTS, repair_conversations
from masterloom.llm.decontamination import find_benchmark_overlap
from masterloom.llm.exact_dedup import build_hash_index
from masterloom.llm.html_extraction import extract_main_text
from masterloom.llm.lexical_search import Bm25, rank_documents
from masterloom.llm.mixing import Mixture, mix_sources
from masterloom.llm.quality import classify_quality
from masterloom.llm.secret_scan import scan_secrets
from masterloom.llm.simhash import group_near_duplicates
from masterloom.llm.tables import read
from masterloom.llm.token_counts import count_tokens
from masterloom.llm.token_ids import decode_ids, encode_texts
from masterloom.llm.toxicity import score_toxicity, train_toxicity_model
from masterloom.llm.turn_edits import EditCosts
from masterloom.llm.url_filter import classify_captures, build_validity_intervals
from masterloom.operators.joins import join_null_safe

TOKENIZER_FILE = "word_bpe_49k.json"
LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the IDs are held out for evaluation."""
    docs = read(spark, data_dir, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_holdout)
    )
    scored = score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(read(spark, data_dir, "documents"), TOKENIZER_FILE)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def capture_verdicts(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each page capture against the blocklists as of its fetch time."""
    fetched = captures.select("page_id", "url", "fetched_at")
    classified = classify_captures(fetched, build_validity_intervals(changes))
    return classified.select(*fetched.columns, "verdict.*")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and by verdict."""

    def count_where(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matching).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    certain_findings = F.filter("findings", lambda finding: finding["certain"])
    scan = scan_secrets(
        read(spark, data_dir, "documents"), owner="source", repository="doc_id"
    )
    return scan.per_document().select(
        "doc_id",
        *(count_where("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(certain_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(count_where("verdict", verdict) for verdict in ("live", "example")),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    docs = read(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return build_hash_index(
        read(spark, data_dir, "documents")["doc_id", "text"]
    ).memberships()


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, within-language quantile and ``kept`` flag."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return classify_quality(docs, labels).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return training_mixture(read(spark, data_dir, "documents")).usage()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap statistics and its decontaminated text."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_benchmark_overlap(
        docs, benchmark, max_words=10, max_item_share=1.0
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "clean_text",
    )


def top_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    items = read(spark, data_dir, "benchmark", as_stored=["item_id"])
    bm25 = Bm25(k1_tenths=8, b_percent=75)
    return rank_documents(read(spark, data_dir, "documents"), items, k=10, bm25=bm25)


def conversation_repairs(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Report the defects and minimum-cost repair for each ``conv_id`` in ``expected``.

    A conversation with no turns is treated as empty and needs no repair.
    """
    costs = EditCosts(rerole=1, delete=2, insert=5, truncated=5)
    report = repair_conversations(turns, costs).report()
    defaults = {
        **dict.fromkeys(COUNTS, 0),
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    joined = join_null_safe(expected.select("conv_id").distinct(), report, ["conv_id"])
    is_missing = F.col("audit").isNull()
    return joined.withColumns(
        {
            name: F.when(is_missing, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, LOSSLESS_TOKENIZER_FILE).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
        }
    )
    decoded = decode_ids(encoded, LOSSLESS_TOKENIZER_FILE)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with a word budget of 1.5x the corpus, cycling source weights 5, 2 and 1."""
    return mix_sources(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def get_query_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")

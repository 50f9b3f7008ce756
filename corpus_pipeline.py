"""Pipeline that turns raw documents into sharded training blocks.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input
columns, regardless of their names, and empty input yields empty output. Stages that process text
in Python lower the session's Arrow batch size unless it is already configured.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from masterloom.llm.decontamination import decontaminate
from masterloom.llm.exact_dedup import build_hash_index
from masterloom.llm.quality import filter_by_quality
from masterloom.llm.queries import training_mixture
from masterloom.llm.simhash import drop_near_duplicates
from masterloom.llm.tables import read
from masterloom.llm.tasks import set_default_batch_size
from masterloom.session import build_session
from masterloom.workspace import stage_for_reuse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive documents and those above their language's perplexity quantile.

    Null and blank texts are dropped. A null language forms its own group, and rows with the same
    id are kept or dropped together.
    """
    set_default_batch_size(spark)
    return filter_by_quality(docs, read(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return build_hash_index(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Null and blank texts have a fingerprint of zero. Identical rows are reduced to at most one.
    """
    set_default_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop any document that quotes a benchmark item, since its other text may leak the answer.

    Each row is evaluated on its own text only, so null texts, null ids and duplicates of clean
    rows are kept.
    """
    set_default_batch_size(spark)
    return decontaminate(
        docs, read(spark, sf_dir, "benchmark"), max_words=10, max_document_share=0
    )


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight and return one row per block, with its text and ``doc_ids``.

    Null text contributes no words, a null source sorts last, and duplicate rows each count.
    """
    return training_mixture(docs).blocks()


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory.

    The hash index has already written its deduplicated rows there, so they are not rewritten.
    An empty table yields no blocks.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage_fn in STAGES:
        docs = stage_for_reuse(stage_fn(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the blocks partitioned by shard and sorted by slot."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    blocks = run(build_session(), args.data).repartition("shard")
    blocks.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        args.output
    )


if __name__ == "__main__":
    main()

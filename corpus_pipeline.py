"""Tokenize a raw corpus after language filtering, deduplication and benchmark decontamination.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full output of the
previous one. All stages except the last only filter rows and never modify them.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.byte_bpe import encode_documents
from rackledger.llm.corpus import is_held_out, read_table
from rackledger.llm.decontamination import drop_contaminated
from rackledger.llm.exact_dedup import drop_exact_duplicates
from rackledger.llm.language_id import drop_rejected, train_identifier
from rackledger.llm.queries import LANGUAGE_ID_FOLD
from rackledger.llm.simhash import drop_near_duplicates
from rackledger.llm.staging import run_staged_steps
from rackledger.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    Texts that are null, empty or contain no letters are also dropped. Rows with a null label are excluded from
    training, and a null id is never held out. Long texts are not truncated, and duplicate rows are kept or dropped
    together. Extra columns pass through regardless of name, and empty input produces empty output.
    """
    return drop_rejected(
        docs, train_identifier(docs.where(~is_held_out(*LANGUAGE_ID_FOLD)))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id.

    Null and empty texts compare equal, and long texts are not truncated. Null ids rank lowest, and duplicate rows
    collapse to exactly one. Extra columns pass through regardless of name, and empty input produces empty output.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate texts by SimHash fingerprint and keep the row with the smallest id in each cluster.

    Null, empty and blank texts all have fingerprint zero, so they form one cluster. Long texts are not truncated. A
    null id is kept only if its cluster has no other id, and duplicate rows collapse to exactly one. Extra columns pass
    through regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, and long texts are not truncated. Each row is checked on its own text, including
    duplicate rows and rows with null or duplicate ids. Extra columns pass through regardless of name, and empty input
    produces empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded tokens, which matches that of the source text.

    Null and empty texts have no tokens, and long texts are not truncated. Every input row produces one output row,
    including duplicates and rows with a null id. Extra columns are dropped regardless of name, and empty input produces
    empty output.
    """
    return encode_documents(docs, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder, materializing intermediate results as Parquet.

    At most two intermediate copies of the corpus exist at a time.
    """
    *filters, last_stage = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return last_stage(run_staged_steps(read_table(spark, sf_dir), filters))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

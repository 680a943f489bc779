"""Reports that each run one operator, with its production settings, over a whole corpus directory.

Long texts are replaced with digests so that two runs can be compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.alignment import align_documents, with_link_support
from rackledger.llm.byte_bpe import encode_documents
from rackledger.llm.chat import format_conversations, extract_loss_texts, parse_messages
from rackledger.llm.corpus import is_held_out, read_table
from rackledger.llm.decontamination import mark_contaminated
from rackledger.llm.exact_dedup import mark_exact_duplicates
from rackledger.llm.language_id import identify_languages, train_identifier
from rackledger.llm.lm_scoring import score_documents, train_language_model
from rackledger.llm.merkle import audit_documents, build_manifest
from rackledger.llm.sharding import assign_shards
from rackledger.llm.simhash import group_near_duplicates
from rackledger.llm.substring_dedup import remove_repeated_passages
from rackledger.llm.token_counts import count_tokens
from rackledger.llm.url_filter import ALLOW, BLOCK, classify_pages, create_rules_df

CONTEXT_TOKENS = 512
SHARDS = 16
# The number of folds, and the fold held out from training.
LANGUAGE_MODEL_FOLD = (5, 1)
LANGUAGE_ID_FOLD = (4, 2)
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Matches any run of ASCII whitespace except a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document loses to 50-word passages from earlier ones, and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, corpus_dir))
    normalized_text = F.trim(
        F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's log10 probability under a language model trained on the corpus with 20% held out."""
    documents = read_table(spark, corpus_dir)
    held_out = is_held_out(*LANGUAGE_MODEL_FOLD)
    model = train_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, with the match length and matching benchmark items."""
    return mark_contaminated(
        read_table(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_table(spark, corpus_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report, for each document, how many documents have the same text and which one deduplication keeps."""
    return mark_exact_duplicates(read_table(spark, corpus_dir))


def token_count_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_table(spark, corpus_dir)).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's shard and slot across 16 shards of nearly equal byte size.

    Adding a shard changes every shard boundary under this strategy, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, corpus_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoding_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report digests of each document's token ids and of the bytes they decode to."""
    return encode_documents(read_table(spark, corpus_dir), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def language_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the corpus labels, with 25% held out."""
    documents = read_table(spark, corpus_dir)
    held_out = is_held_out(*LANGUAGE_ID_FOLD)
    predictions = identify_languages(
        documents, train_identifier(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def alignment_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's token alignment groups under two tokenizers, and the corpus frequency of its links."""
    count_columns = ["n_a", "n_b", "n_groups"]
    aligned = align_documents(
        read_table(spark, corpus_dir), [*count_columns, "groups", "links"]
    )
    digest = (
        F.when(F.col("n_groups") > 0, _sha256(F.col("groups")))
        .otherwise("")
        .alias("groups_sha256")
    )
    link_stats = with_link_support(
        aligned.select("doc_id", *count_columns, digest, "links")
    )
    return link_stats.select(
        "doc_id", *count_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def url_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each crawled page is allowed, using the matching URL rule or falling back to host reputation."""
    return classify_pages(
        read_table(spark, corpus_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def manifest_audit(documents: DataFrame, documents_copy: DataFrame) -> DataFrame:
    """Audit ``documents_copy`` against a manifest built from ``documents``, replacing each proof with a digest."""
    siblings = F.array_join(F.flatten("proof.siblings"), "")
    return audit_documents(documents_copy, build_manifest(documents)).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        _sha256(siblings).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def chat_round_trip(messages: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and report digests of its messages and its training loss text."""
    formatted = F.col("formatted")
    parsed = format_conversations(messages).select(
        "conv_id",
        parse_messages(formatted).alias("messages"),
        F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss_text"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "messages",
        lambda message: F.concat(message.role, F.lit("\n"), message.text, F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _sha256(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)

"""Corpus processing jobs that run on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.llm import host_quality, identifiers, mixing, packing, sharding
from webmart.llm.minhash import SimilarityConfig
from webmart.llm.near_duplicates import find_near_duplicates
from webmart.llm.personal_data import find_personal_data
from webmart.llm.spot_signatures import match_fingerprints
from webmart.llm.tables import read_corpus
from webmart.llm.token_counts import count_tokens
from webmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from webmart.llm.vocabulary import load_vocabulary
from webmart.runtime import create_scratch_dir

TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4_096
SHARDS = 256


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a classifier on ``docs`` with the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` to a sequence, replacing its token ids with a checksum."""
    pieces = packing.split_into_pieces(docs, load_vocabulary(TRAINING_VOCABULARY))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequence and offset of every document piece."""
    return build_packing_plan(read_corpus(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards to a temporary directory and return a per-document manifest."""
    path = f"{create_scratch_dir(spark, 'shards')}/documents"
    shards = sharding.make_shard_names(SHARDS)
    return sharding.write_shards(read_corpus(spark, data_dir), path, shards).select(
        "doc_id",
        "slot",
        "shard",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.crc32("text").alias("text_crc32"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with match counts and a digest for the four base rules."""
    base_rules = (
        identifiers.EMAIL,
        identifiers.IP_ADDRESS,
        identifiers.CARD,
        identifiers.PHONE,
    )
    kinds = [rule.kind for rule in base_rules]
    base_spans = F.filter(
        "spans", lambda span: ~span["learned"] & span["kind"].isin(kinds)
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["learned"]))
        .cast("long")
        .alias("n_learned"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    base_rule_names = [host_quality.TOO_SHORT.name, host_quality.REPEATED_WORDS.name]
    return host_quality.evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(base_rule_names)).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        "host",
        F.concat_ws(",", "host_failed_rules").alias("host_failed_rules"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the size of the corpus, with one row each time a document is drawn."""
    vocabulary = load_vocabulary(TRAINING_VOCABULARY)
    sizes = mixing.document_sizes(read_corpus(spark, data_dir), vocabulary)
    mixture = mixing.plan_mixture(sizes)
    sampled = mixing.sample_mixture(sizes, mixture, key=F.col("key"))
    return sampled.drop("key").withColumn("exponent", F.lit(mixture.exponent))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    counts = count_tokens(
        read_corpus(spark, data_dir), load_vocabulary(COUNTING_VOCABULARY)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "overlap")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the offsets of its significant passages."""
    docs = read_corpus(spark, data_dir)
    spans = F.transform(
        "passages", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("passages"),
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with similar spot signatures."""
    return match_fingerprints(read_corpus(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 85% of their three-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(width=3, threshold=0.85)
    )

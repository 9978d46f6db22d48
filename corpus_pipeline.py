"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the corpus tables. All stages except the last preserve their input columns, including extra ones.
Every stage handles null, empty and very long texts, null and duplicate ids, and empty tables; see
the underlying operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.llm import mixing, queries
from webmart.llm.frames import nest_columns, unnest_columns
from webmart.llm.near_duplicates import drop_near_duplicates
from webmart.llm.personal_data import redact_personal_data
from webmart.llm.tables import read_corpus
from webmart.llm.toxicity import drop_toxic
from webmart.llm.vocabulary import load_vocabulary
from webmart.runtime import release, transient_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all if there are no labels."""
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholder tags and recompute ``n_chars``, keeping all rows."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, in training order. Copies keep their id."""
    sizes = mixing.document_sizes(docs, load_vocabulary(queries.TRAINING_VOCABULARY))
    mixture = mixing.plan_mixture(sizes)
    release(sizes)
    keyed_df = nest_columns(docs, source=F.col("source"), key=mixing.document_key())
    return unnest_columns(
        mixing.sample_mixture(keyed_df, mixture, F.col("key")).orderBy("position")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 2,048 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        with transient_steps(spark) as materialize:
            result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs

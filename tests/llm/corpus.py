"""Small test corpora. All texts, people and identifiers are synthetic."""

import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.runtime import create_literal_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "Key",
    "label",
    "count",
    "rank",
    "text_key",
    "host",
    "a.b",
)

_SYLLABLES = "ba ko mi ru te sho län çé vy zu".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate text from random synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new synthetic words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=6))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", "a"),
    (4, "one", None),
    (5, "ONE", "b"),
    (
        6,
        "🌿 naïve İ ΑΣ e\u0301 \u0301x\u00a0y\u2028z\x1cw\0v <|endoftext|> </s> ▁ it's",
        "b",
    ),
    (7, prose(7), "b"),
    (7, prose(7), "b"),
    (7, prose(8), "a"),
    (None, prose(7), "a"),
    (None, prose(9), "a"),
    (None, None, None),
    (-8, "\n".join(prose(seed, 50) for seed in range(100, 900)), "c"),
    (2**62, "x" * 40_000, "c"),
]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` tuples. The other columns are null."""
    padded_rows = ((doc_id, text, None, source, None) for doc_id, text, source in rows)
    return create_literal_df(spark, padded_rows, DOCUMENT_COLUMNS)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of single-source documents with sequential ids starting at 0."""
    return table(spark, ((doc_id, text, "web") for doc_id, text in enumerate(texts)))


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, all set to the sentinel value "mine"."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read the documents in ``data_dir`` as a mapping from id to text."""
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def brute_force_components(
    sets: Mapping[int, set], is_linked: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component by comparing all pairs.

    ``is_linked`` receives the intersection and union sizes of each overlapping pair.
    """
    neighbours = defaultdict(set)
    for (left_id, left_set), (right_id, right_set) in combinations(sets.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and is_linked(overlap, len(left_set) + len(right_set) - overlap):
            neighbours[left_id].add(right_id)
            neighbours[right_id].add(left_id)
    components = {}
    for root in sorted(sets):
        frontier = {root} - components.keys()
        while frontier:
            components |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(neighbours[node] for node in frontier))
                - components.keys()
            )
    return components

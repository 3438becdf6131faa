"""Small synthetic corpora and helpers for building expected results."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row id item size count start end spans digest document owner window position tokens codes ids sections "
    "shard slot score hash metadata redacted assign hex through _maybe _word _bits _key_hash _range"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's we'll they'RE 'tis ''s o'clock\n\n  two  spaces   no-break　wide end  ",
    "naïve café Ünïcödé 日本語のテキスト 👩‍👩‍👧 ½ ² ٣ é \x00\x1c\x7f",
    "a<|endoftext|>b  <|endoftext|> 's<|endoftext|><|endoftext|<|endoftext|>",
]


def random_words(
    seed: int, count: int, syllables: str = "ka lo mi nu pe ra si to vu wa ze bi"
) -> list[str]:
    rng = random.Random(seed)
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, count: int, **options: str) -> str:
    return " ".join(random_words(seed, count, **options))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    docs = spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3).checkpoint()
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def expected_clusters(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return ``(component_id, degree)`` for each id, labelling each connected component with its minimum id."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in neighbours}

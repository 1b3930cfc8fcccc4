"""Small synthetic corpora and brute-force reference implementations for operator tests."""

import random
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flawdex.llm.tasks import CHUNK_BYTES
from tests.rows import make_df

Document = tuple[int | None, str | None]

# Names that collide with the operators' output or temporary columns, or that need quoting.
CONFLICTING_COLUMNS = """
    blob cell computed copy dropped first hits ids key KEY_ length line_counts lines lot node
    offset piece place position row row_num score shard spans start tie _salt _slice a.b a`b
""".split()

_SYLLABLES = "th er an on re in ed nd ha at en es or ti ou ble ing".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


# Longer than a task's chunk size, so that it crosses chunk boundaries.
LONG_TEXT = generate_text(99, CHUNK_BYTES // 4)

EDGE_CASE_DOCUMENTS: list[Document] = [
    (5, None),
    (6, ""),
    (7, " \t\r\n\n"),
    (8, "One"),
    (
        9,
        "ÉCOLE İstanbul ΟΔΟΣ\N{NO-BREAK SPACE}x 🐞\x00 <|endoftext|> it's\x1cover\x0bnow",
    ),
    (10, LONG_TEXT),
    (11, generate_text(1, 80)),
    (11, generate_text(1, 80)),
    (12, generate_text(1, 80)),
    (13, generate_text(2, 80)),
    (13, generate_text(3, 80)),
    (None, generate_text(2, 80)),
    (None, generate_text(4, 80)),
    (None, None),
    (-(2**63), "?!"),
    (2**63 - 1, "x" * 3_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with each conflicting column set to its own name."""
    base_df = make_df(spark, "doc_id BIGINT, text STRING", rows).repartition(partitions)
    return base_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except those the operator replaces."""
    row = result_df.first().asDict()
    assert len(row) == len(result_df.columns)
    assert [name for name in CONFLICTING_COLUMNS if row[name] != name] == sorted(
        replaced_columns
    )


def find_expected_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret that the base rules should detect."""
    pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        ("assign", m) for m in re.finditer(pattern, text, re.I | re.A) if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def compute_expected_components(
    ids: list[int | None], has_edge: Callable[[int, int], bool]
) -> list:
    """Return the minimum ID in each node's connected component, using all-pairs comparison."""
    component_ids, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbors
            component += neighbors
        non_null_ids = [ids[node] for node in component if ids[node] is not None]
        component_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [component_ids[node] for node in range(len(ids))]

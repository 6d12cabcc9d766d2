"""Helpers for the corpus tests. All generated text, junk content and URLs are synthetic."""

import itertools
import random
import re
import string
from collections.abc import Iterable, Mapping, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.operators.reshape import create_local_df
from tests.support import assert_same_rows

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"
PAGE_COLUMNS = "page_id bigint, url string, html string"
LABEL_COLUMNS = "doc_id bigint, quality int"

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "key",
        "kept",
        "keep_id",
        "score",
        "size",
        "label",
        "length",
        "offset",
        "shard",
        "hash",
        "bucket",
    ),
    *(
        "features",
        "host",
        "position",
        "taken",
        "repeats",
        "document",
        "chosen",
        "_row",
        "_stripe",
        "a.b",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ne", "dri", "pa", "gu", "el")


def generate_text(seed: object, num_words: int = 80) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def junk(seed: object, num_words: int = 80) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        word.upper() + rng.choice(["###", "$$$", "&&&"])
        for word in generate_text(seed, num_words).split()
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in id_text_pairs],
        DOCUMENT_COLUMNS,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n", "en", None),
        (4, generate_text("long", 60_000), None, "books"),
        (5, generate_text("twin"), "en", "web"),
        (6, generate_text("twin"), "en", "web"),
        (7, generate_text("repeated"), "en", "web"),
        (7, generate_text("repeated"), "en", "web"),
        (8, "a smaller text", "en", "web"),
        (8, "the greater text", "en", "web"),
        (None, generate_text("without an id"), "en", "web"),
        (
            -(2**63),
            "\N{KELVIN SIGN} İ \N{GRINNING FACE}\N{NO-BREAK SPACE}Ü\x00",
            "en",
            "",
        ),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, make_edge_case_rows(), DOCUMENT_COLUMNS)
    )


def make_edge_case_texts() -> dict[int, str]:
    """Return the edge-case texts keyed by ID, as seen by operators that deduplicate on ``doc_id``."""
    return dict(
        sorted(
            (doc_id, text or "")
            for doc_id, text, _, _ in make_edge_case_rows()
            if doc_id is not None
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def build_shingles(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def find_near_duplicates_brute_force(
    texts: Mapping[int, str | None], threshold_percent: int
) -> list[tuple]:
    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        if (
            not 0
            < threshold_percent * max(len(left), len(right))
            <= 100 * min(len(left), len(right))
        ):
            return False
        return 100 * len(left & right) >= threshold_percent * len(left | right)

    edges = [
        pair
        for pair in itertools.combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[pair[0]], shingles[pair[1]])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches a DuckDB query over the corpus tables, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        assert_same_rows(
            df.select([column[0] for column in result.description]), result.fetchall()
        )


def column(df: DataFrame, name: str) -> Sequence:
    return [value for (value,) in df.select(name).collect()]

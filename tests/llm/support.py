"""Test helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "digest",
        "size",
        "count",
        "node",
        "links",
        "draw",
        "label",
        "owner",
        "part",
        "first",
        "weight",
    ),
    *(
        "score",
        "Shard",
        "slot",
        "target",
        "copies",
        "secrets",
        "personal_data",
        "n_links",
        "item_id",
        "a.b",
    ),
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "ve",
    "dor",
    "ni",
    "pe",
    "gal",
    "os",
)
# Made-up insults.
TOXIC_WORDS = ("blorthead", "snivgrub", "quaxwit")


def generate_text(seed: int | str, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = [
        ".\n" if position % 12 == 0 or position == num_words else " "
        for position in range(1, num_words + 1)
    ]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(text.split())
    )


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def table(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: pa.Schema = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema)).repartition(
        partitions
    )


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    return [
        make_document(-5, None),
        make_document(9001, None, None),
        make_document(9002, ""),
        make_document(9003, " \t\r\n\x0b\x0c"),
        make_document(9004, "İstanbul ΣΟΦΟΣ 😀 é \x00 漢字"),
        make_document(9005, generate_text("long", 40_000)),
        make_document(9006, "x" * 3_000),
        *[make_document(9007, generate_text("repeated"))] * 3,
        make_document(9008, generate_text("one id")),
        make_document(9008, generate_text("two texts")),
        make_document(None, generate_text("no id"), None),
        make_document(None, None, None),
        make_document(2**63 - 1, "last"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(
    ids: Sequence[int | None], are_linked
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the smallest id in its connected component, by comparing all index pairs."""
    degrees = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if are_linked(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return list(zip(degrees, min_ids))

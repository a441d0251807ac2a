"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

_SYLLABLES = {
    "en": "th ing er on ed ly wh ble".split(),
    "de": "sch ung keit ä ü tz pf ach".split(),
    "fr": "eau é è oi ç aux que elle".split(),
}
_FUNCTION_WORDS = {
    "en": "the of and to".split(),
    "de": "der die und zu".split(),
    "fr": "le de et les".split(),
}

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "key document size shard draw position spans taken pool bits rank root count score label word gram row kept "
    "case keep perplexity payload page sha1 original start length member signatures permutation block n_chars col name"
).split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


EDGE_CASE_DOCUMENTS = [
    document(-5, None, None, None),
    document(0, ""),
    document(1, " \t\r\n\x0b\x0c"),
    document(2, "one"),
    document(3, "123 456 !!!", source=None),
    document(4, generate_text(4, 30_000)),
    document(5, "x" * 20_000),
    document(6, "Ünï ÇÖDÉ\xa0漢字 🙂  it's\n\n<|endoftext|> \0 é", lang=None),
    *[document(7, generate_text(7))] * 3,
    document(7, generate_text(8)),
    document(9, generate_text(7), source="Web"),
    document(None, generate_text(10)),
    document(None, generate_text(7)),
    document(1 << 62, generate_text(11), source="ü"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_COLUMNS, rows))


def brute_force_components(items: list, is_linked) -> list[int]:
    """Label each item with the smallest index in its connected component, by comparing all pairs."""
    roots = list(range(len(items)))
    for i, a in enumerate(items):
        for j, b in enumerate(items[:i]):
            if roots[i] != roots[j] and is_linked(a, b):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots


def min_component_ids(rows: list[dict], roots: list[int]) -> list[int | None]:
    """Return the smallest non-null ``doc_id`` in each row's component, or None if there is none."""
    root_id_pairs = [
        (root, row["doc_id"])
        for root, row in zip(roots, rows)
        if row["doc_id"] is not None
    ]
    return [
        min(
            (doc_id for doc_root, doc_id in root_id_pairs if doc_root == root),
            default=None,
        )
        for root in roots
    ]

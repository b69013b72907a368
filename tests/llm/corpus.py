"""Helpers for generating small test corpora. All words and texts are synthetic."""

import random

from tests.frames import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "doc row salt bucket start node root size block segment term length rank spans score kept serial".split()


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"{rng.choice('wéñß')}{rng.randrange(vocab_size)}" for _ in range(num_words)
    )


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate low-quality text: one repeated word, all caps with exclamation marks, or a navigation menu."""
    words = prose(rng, rng.randrange(20, 200)).split()
    return rng.choice(
        [" ".join(words[:1] * len(words)), "!! ".join(words).upper(), " | ".join(words)]
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def generate_edge_case_rows(
    rng: random.Random, long_text_words: int = 30_000
) -> list[tuple]:
    """Generate rows covering nulls, blanks, a very long text, a duplicate row and one ID with two texts."""
    duplicate_text = prose(rng, 60)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r "),
        (-4, "one"),
        (-5, prose(rng, long_text_words)),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-7, prose(rng, 50)),
        (-7, prose(rng, 50)),
        (None, prose(rng, 50)),
        (None, None),
        (-8, "nul\0byte no\u00a0break \U0001f68c" + "x" * 700),
    ]


def documents(spark, rows, clashing=False):
    docs_df = create_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    return (
        docs_df.selectExpr(
            "*",
            *(f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES),
            "1 AS `a.b`",
        )
        if clashing
        else docs_df
    )


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def compute_component_ids(ids, edges):
    """Return the minimum non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]

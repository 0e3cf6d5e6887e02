"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from tests.building import create_df

SYLLABLES = "ba ke li mo nu ra se ti vo wü zé ña or an th".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with `num_words` words in total."""
    remaining, sentences = words(rng, num_words), []
    while remaining:
        sentence_length = rng.randint(4, 14)
        sentences.append(
            " ".join(remaining[-sentence_length:]).capitalize()
            + rng.choice([". ", ".\n"])
        )
        del remaining[-sentence_length:]
    return "".join(sentences).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def create_documents_df(spark, texts, *extra_columns):
    """Create a documents DataFrame from (id, text) pairs, or from texts with IDs starting at 0.

    Any `extra_columns` are filled with a placeholder string.
    """
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    ddl = "doc_id bigint, text string" + "".join(
        f", `{name}` string" for name in extra_columns
    )
    return create_df(
        spark, ddl, *((*row, *["noise"] * len(extra_columns)) for row in rows)
    )


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    assert len(rows) == len({row[id_column] for row in rows})
    return {row[id_column]: row for row in rows}


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {i: i for i in ids}

    def find_root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {i: find_root(i) for i in ids}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

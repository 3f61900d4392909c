"""Small synthetic corpora and reference implementations for tests."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit

from modelyard.session import create_local_df

# Column names used internally by the operators, plus one that requires quoting.
CLASHING_NAMES = (
    "id key row size digest node component rank range shard slot score words start statistics "
    "label host wrapper place scan piece unit n_hit component_id lang_pred a.b".split()
)


def prose(
    seed, n_words, syllables=("ka", "to", "mi", "ren", "sul", "dor", "e", "vin", "lu")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_clashing_columns(df):
    missing_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(lit("extra").alias(name) for name in missing_columns))


def documents(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, a duplicate row and a null ID."""
    duplicate_row = (-7, prose("repeated", 30))
    long_row = (-4, prose("long", 300_000))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        long_row,
        duplicate_row,
        duplicate_row,
        (None, prose("no id", 30)),
    ]


def connected_components(ids, edges):
    component_ids = {id_: id_ for id_ in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_groups(rows, threshold=0.75, width=5):
    shingle_ids = {}
    shingle_sets = {
        id_: {
            shingle_ids.setdefault(s, len(shingle_ids)) for s in shingles(text, width)
        }
        for id_, text in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    return connected_components(shingle_sets, edges)


def find_repeated_runs(words, min_words=24, min_repeats=3):
    word_ids = np.array([*map({word: i for i, word in enumerate(words)}.get, words)])
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        mismatches = np.flatnonzero(
            np.r_[True, word_ids[lag:] != word_ids[:-lag], True]
        )
        lengths = np.diff(mismatches) - 1 + lag
        for run_idx in np.flatnonzero(lengths >= max(min_words, min_repeats * lag)):
            periods.setdefault((int(mismatches[run_idx]), int(lengths[run_idx])), lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda run: run[::2]
    )


def remove_repeats(words, runs):
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]

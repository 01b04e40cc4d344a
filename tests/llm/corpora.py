"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tus an é vo sh ig por ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "naïve café ΟΔΟΣ İ 日本語 🙂🙂    x\u0085y \x1c \x00",
    "it's we'll 'd  1234 ,,, a\n\n b\t\tc   ",
]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{i}"], [words[pos], f"more{seed}"]]
        )
    return " ".join(words)


def make_copies_with_seed_collisions(
    count: int,
) -> tuple[dict[int, str], dict[int, tuple[int, int]]]:
    """Return texts by document ID, and the source ID and passage length of each near-duplicate.

    Each near-duplicate passage starts at word offset 20. Documents before and after each source
    contain all of its match seeds, in fragments too short to be removed.
    """
    rng = random.Random(0)
    texts = {}
    near_duplicates = {}
    for n in range(count):
        size, period = 50 + n % 11, (4, 5, 7, 10, 30)[n % 5]
        words, inner_positions = generate_words(n, size), range(1, size - 1)
        edit_positions = (
            inner_positions[period - 2 :: period]
            if n % 2
            else rng.sample(inner_positions, size // period)
        )
        edited_words = [
            f"new{n}x{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        if period == 30:
            edited_words = [*words[:20], f"more{n}", *words[20:35], *words[36:]]
        fragments = [words[pos : pos + 22] for pos in range(0, size, 20)]
        for doc_id, passage in enumerate(
            [*fragments, words, *fragments, edited_words], 1000 + 10 * n
        ):
            texts[doc_id] = (
                f"{generate_text(doc_id, 20)} {' '.join(passage)} {generate_text(10_000 + doc_id, 20)}"
            )
        near_duplicates[doc_id] = doc_id - len(fragments) - 1, size
    return texts, near_duplicates


def make_single_run_copies(count: int) -> tuple[dict[int, str], dict[int, str]]:
    """Return texts by document ID, and each near-duplicate's expected text after passage dedup.

    A near-duplicate shares one long run with its source and at most two consecutive words
    elsewhere. Documents before and after the source also contain that run; the first run is
    boilerplate repeated in 240 of them.
    """
    texts, expected_texts = {}, {}
    for n in range(count):
        period, run_length = (
            (3, 14),
            (3, 26),
            (2, 26),
            (3, 35),
            (2, 42),
            (3, 47),
            (2, 48),
        )[n % 7]
        words, steps = generate_words(n, 50), (50 - run_length) // period
        start = period * (0, steps // 2, steps)[n % 3]
        edit_positions = {
            *range(start - 1, 0, -period),
            *range(start + run_length, 50, period),
        }
        edited_words = [
            f"new{n}x{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        shared_runs = [words[start : start + run_length]] * (1 if n else 120)
        for doc_id, passage in enumerate(
            [*shared_runs, words, *shared_runs, edited_words], 1000 * n
        ):
            prefix = [f"own{doc_id}x{pos}" for pos in range(30)]
            suffix = f"end{doc_id}" * (n % 2)
            texts[doc_id] = " ".join(["The", *prefix, *passage, suffix])
        expected_texts[doc_id] = texts[doc_id].replace(f"{' '.join(edited_words)} ", "")
    return texts, expected_texts


def create_documents_df(spark: SparkSession, rows, **constants) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding a literal column per constant."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs.withColumns({name: lit(value) for name, value in constants.items()})


def compute_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component using label propagation."""
    labels = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels

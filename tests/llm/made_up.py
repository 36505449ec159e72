"""Helpers for generating synthetic test data."""

from itertools import product

from pyspark.sql.functions import lit

COMMON_WORDS = ["the", "of", "and", "to", "in"]
RARE_WORDS = [
    "".join(syllables)
    for syllables in product(
        "ba ké di fo gu la mü ne po ri su ta ve xo zi".split(), repeat=3
    )
]

# Column names that the operators use internally or in their output.
_CONFLICTING_COLUMN_NAMES = "row key identity fingerprint label score start end rank blob path host template count partition tree id"


def words(rng, n: int) -> list[str]:
    return [
        rng.choice(COMMON_WORDS if rng.random() < 0.3 else RARE_WORDS) for _ in range(n)
    ]


def generate_text(rng, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def with_clashing_columns(frame):
    return frame.withColumns(
        {
            name: lit("extra")
            for name in _CONFLICTING_COLUMN_NAMES.split()
            if name not in frame.columns
        }
    )

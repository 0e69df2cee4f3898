"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ka lo mi ren tu va zor pel né ßu in ost".split()
_STOP_WORDS = "the of and to in is that".split()
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "block bytes checksum count cut fingerprint group key record spans weight a.b".split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passage."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.25 else word
        word = word[0].upper() + word[1:] if not words or words[-1][-1] == "." else word
        words.append(word + "." * (rng.random() < 0.1))
    return " ".join(words)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, blank, tiny and very long texts, null or shared IDs, and duplicates."""
    texts = [
        None,
        "",
        " \t\r\n",
        "a",
        "İ ß 😀\x00",
        prose(-1, 100_000),
        "ab " * 3000,
        "x" * 5000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, prose(-2000))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 20, prose(-3000)),
        (None, prose(-4000)),
        (None, None),
    ]


def documents(rows: list[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns likely to cause name collisions."""
    return (
        create_df(rows, schema)
        .repartition(3)
        .select("*", *(F.lit(n).alias(n) for n in CONFLICTING_COLUMN_NAMES))
    )


def has_extras(row) -> bool:
    """Return whether the extra columns added by ``documents`` are unchanged."""
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )

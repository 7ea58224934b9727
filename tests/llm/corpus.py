"""Synthetic text generators and edge-case documents that every operator must handle."""

import os
import random
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

# The word-level tokenizer discards whitespace; the byte-level tokenizer encodes it.
WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = WORD_BPE_PATH.with_name("byte_bpe_50k.json")

SYLLABLES = {
    "north": "ka ri so ten vu lok mis ar".split(),
    "south": "bé zo qui lañ do fe go ul".split(),
    "east": "жи ну да ле пор сты ко ви".split(),
}

# Fragments that Java, Python and Arrow may handle differently: whitespace, case mappings,
# combining marks and wide characters.
_EDGE_CASE_FRAGMENTS = [
    *" " * 25,
    *"\n\n\n\t\r\v\f\0\x1c\x7f\x85\xa0\u2028\u3000\ufeff\ufffd",
    *"\u0301\u0307\u0308\u030a\u030c\u0331\u0338",
    *"HIJTWYİıſßΣσ\u212aéÉ日🍲.,=#<-•…'",
    *"ka Ka KA so жи 7 42 's 'S ... <|endoftext|>".split(),
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "north"
    source: str | None = "web"
    n_chars: int | None = None


def words(seed: object, n_words: int, lang: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int, lang: str = "north") -> str:
    return " ".join(words(seed, n_words, lang))


def generate_corrupted_text(seed: object, n_fragments: int) -> str:
    """Generate corrupted text by concatenating random edge-case fragments."""
    return "".join(
        random.Random(str(seed)).choices(_EDGE_CASE_FRAGMENTS, k=n_fragments)
    )


def replace_random_words(
    original_words: Sequence[str], seed: object, n_edits: int
) -> str:
    """Replace ``n_edits`` randomly chosen words and return the resulting text."""
    result = list(original_words)
    positions = random.Random(str(seed)).sample(range(len(result)), n_edits)
    for position, word in zip(positions, words(seed, n_edits, "south")):
        result[position] = word
    return " ".join(result)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


# Longer than the chunk of text that a task processes at once.
LONG_TEXT = "\n".join(generate_text(f"long {line}", 400) for line in range(400))

EDGE_CASE_DOCS = [
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\r\n\v\f"),
    Doc(9004, "?! 12 … ½"),
    Doc(9005, "x"),
    Doc(9006, "İİ É́ 🍲 a\0b c d\r\n“ß”"),
    Doc(9007, LONG_TEXT),
    Doc(9008, "z" * 100_000),
    Doc(None, generate_text("no id", 70)),
    Doc(None, None, None, None),
    Doc(9010, generate_text("no labels", 70), None, None),
    *[Doc(9011, generate_text("repeated row", 70))] * 2,
    Doc(9012, generate_text("shared id", 70)),
    Doc(9012, generate_text("same id again", 70)),
    Doc(-(2**62), generate_text("negative id", 70)),
]

"""Synthetic labelled examples for training the PII detector on unlabelled corpora.

Synthetic PII and hard negatives are inserted between words from the corpus, with or without a preceding cue
word. All values are randomly generated; none is taken from a real person.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random
from typing import NamedTuple

from tarn.llm.pii_candidates import CUES, KINDS, Span, iban_remainder, passes_luhn

# Template placeholders. Each expands to one random character, and W expands to a word from the corpus.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase,
}

# Common formats for each kind of PII.
_PII_TEMPLATES = {
    "email": (
        "W.W@W.com",
        "W [at] W [dot] org",
        "W(at)W(dot)net",
        "W at W dot com",
        "W##[at]W.de",
        "W @ W.fr",
        "Wé@W.es",
    ),
    "ip": (
        "1##.%#.#.1##",
        "%#[.]1##[.]%#[.]#",
        "2001:~~~:~~~~::~~~~",
        "2~~~:~~~~:~~~:~~~~:~:~~~~:~~~:~~~~",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%##/#######",
        "+% (###) ###-####",
        "+%# ## #### ####",
        "00%# ### ######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE00##################",
        "GB00 &&&& #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "ES00####################",
    ),
    "secret": (f"sk-{'*' * 32}", f"pat_{'*' * 36}", "*" * 40),
}

# Formats that count as PII only when preceded by a cue.
_CUE_REQUIRED_TEMPLATES = {
    "email": ("W at W.com",),
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("~" * 32, "~" * 40, "^" * 40, "~" * 64, "*" * 10, "W##!"),
}

# Hard negatives: dates, times, versions, amounts, codes and phrases that resemble PII.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#/0#/19##",
    "2#.0#.20##",
    "19##-20##",
    "20##-1#-0# 1#:##:##",
    "1#:##:##",
    "20##0#1#",
    "#.#.##.####",
    "%##.%##.%##.%##",
    "% ### ###",
    "%#.###.###",
    "#.##########",
    "#.################",
    "%####.##",
    "1############",
    "978-#-###-#####-#",
    "## ## ## ## ## ##",
    "# # # # # #",
    "19## 19## 20## 20##",
    "%####-####",
    "%######",
    "##.# ##.# ##.#",
    "(19##) ###-###",
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "W-W-W-W-20##",
    "W_W_W_W_v#",
    "&&##########",
    "&&## #### #### ####",
    "W at W.W",
    "W at #.##",
    "W@#.#.#",
    "key: WW",
    "token = W_W",
)

# Pairs of (separator between the cue and the value, suffix after the value).
_VALUE_DELIMITERS = ((" ", ""), (": ", ""), (" is ", ""), (' = "', '"'), ("=", ""))

_FILLER_WORDS = "the report was sent to our office and we have now read most of it with some care".split()


class Example(NamedTuple):
    """A text labelled with all of its PII spans."""

    text: str
    spans: tuple[Span, ...]


def generate_examples(texts: Iterable[str], count: int, seed: int = 0) -> list[Example]:
    """Generate `count` examples using words from `texts` as context. About half contain PII."""
    rng = Random(seed)
    words = [
        word for text in texts for word in text.split() if not re.search("[0-9@]", word)
    ] + _FILLER_WORDS
    template_words = [
        word.lower() for word in words if word.isalpha() and len(word) < 16
    ]

    def sample_context() -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randrange(7)])

    def generate_value() -> tuple[str | None, str, str, str]:
        kind, template, cue = _sample_template(rng)
        value = "".join(
            rng.choice(template_words if char == "W" else _ALPHABETS.get(char, char))
            for char in template
        )
        separator, suffix = rng.choice(_VALUE_DELIMITERS) if cue else ("", "")
        cased_cue = rng.choice([str.lower, str.title, str.upper])(cue)
        return kind, cased_cue + separator, _with_check_digits(kind, value, rng), suffix

    examples = []
    for _ in range(count):
        text, spans = f"{sample_context()} ".lstrip(), []
        # Place some values side by side, as in a list, to produce candidates that span both.
        for _ in range(rng.choice([1, 1, 2])):
            kind, prefix, value, suffix = generate_value()
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix + rng.choice([" ", " ", " ", ", ", "\n"])
        examples.append(Example(text + sample_context(), tuple(spans)))
    return examples


def _sample_template(rng: Random) -> tuple[str | None, str, str]:
    """Sample a (kind, template, cue) tuple. The kind is None for non-PII, and the cue may be empty."""
    non_pii_cue = rng.choice(CUES["harmless"])
    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice(KINDS)
        return (
            kind,
            rng.choice(_PII_TEMPLATES[kind]),
            rng.choice(["", rng.choice(CUES[kind])]),
        )
    if draw < 0.65:
        kind, template = rng.choice(
            [
                (kind, template)
                for kind, templates in _CUE_REQUIRED_TEMPLATES.items()
                for template in templates
            ]
        )
        if draw < 0.53:
            return kind, template, rng.choice(CUES[kind])
        return None, template, rng.choice(["", non_pii_cue])
    if draw < 0.72:
        return (
            None,
            rng.choice(
                [
                    *_PII_TEMPLATES["card"][:3],
                    _PII_TEMPLATES["phone"][1],
                    *_PII_TEMPLATES["ssn"],
                ]
            ),
            non_pii_cue,
        )
    return None, rng.choice(_NON_PII_TEMPLATES), rng.choice(["", "", non_pii_cue])


def _with_check_digits(kind: str | None, value: str, rng: Random) -> str:
    """Set valid check digits on all IBANs but only half the cards, since a mistyped card is nearly as sensitive."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        payload = re.sub("[^0-9]", "", value)[:-1]
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return value

"""Rule-based PII matching, candidate generation and feature extraction for a single text.

Every pattern runs in linear time on any input.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "ssn", "iban", "secret")
CONTEXT_CHARS = 40

# Context keywords that typically precede each kind of PII, or a non-sensitive number or code.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "address", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "tax id", "national id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("password", "passwd", "secret", "token", "key", "bearer"),
    "harmless": (
        "order",
        "invoice",
        "tracking",
        "isbn",
        "version",
        "serial",
        "sku",
        "ticket",
        "commit",
        "checksum",
        "sha",
        "total",
        "price",
        "timestamp",
        "date",
        "page",
        "ref",
        "build",
        "doi",
    ),
}

_SECRET_CUE = "|".join(CUES["secret"])

# Matches every text that contains a certain span or a candidate. Evaluated on whole batches, outside Python.
PREFILTER_PATTERN = rf"(?i)[0-9@]|[\[({{]at[\])}}]|[ \[({{]dot[ \])}}]| at [^ .]+\.\S|({_SECRET_CUE})[\"' ]*[:=]"

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_DOMAIN = re.compile(
    r"(?:@ ?|[\[({]at[\])}] ?| at )[\w-]{1,63}(?:(?:\.| ?[\[({]dot[\])}] ?| dot )[\w-]{1,63}){1,8}",
    re.IGNORECASE,
)
_LOOSE_LOCAL = re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?\Z")
_CANDIDATE_PATTERNS = [
    ("card", r"(?<![0-9])([0-9]{12,19})(?![0-9])"),
    ("card", r"(?<![0-9])([0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"),
    ("phone", r"(?<![0-9A-Za-z])([+(]?[0-9][0-9 ()./-]{5,18}[0-9])(?![0-9])"),
    (
        "phone",
        r"(?<![0-9])((?:\+[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9])",
    ),
    ("ssn", r"(?<![0-9])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])"),
    ("ip", r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])"),
    (
        "ip",
        r"(?<![0-9A-Za-z:])((?=[A-Fa-f:]{0,39}[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![0-9A-Za-z])",
    ),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("secret", r"(?<![0-9A-Za-z_+-])((?=[A-Za-z_+-]*+[0-9])[0-9A-Za-z_+-]{20,}+)"),
    ("secret", rf"(?i:{_SECRET_CUE})[\"' ]{{0,3}}[:=][\"' ]{{0,3}}([^\s\"',;]{{6,}}+)"),
]
_COMPILED_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]
_CUE_PATTERNS = {
    kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(words)})(?![^\W\d_])")
    for kind, words in CUES.items()
}
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"(19|20)\d\d([ ./-]|[01]\d[0-3]\d$)|[0-3]?\d[./-][0-3]?\d[./-](19|20)?\d\d\b(?![./-])"
)
_TOP_LEVEL_DOMAIN = re.compile(
    r"\b(?:com|org|net|edu|gov|io|de|fr|es|uk)\Z", re.IGNORECASE
)
_UNIT = re.compile(
    r" ?(?:[€£]|(?:usd|eur|km|kg|bytes|ms|units|people)\b)", re.IGNORECASE
)


class Span(NamedTuple):
    """A PII span of one kind. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_certain_spans(text: str) -> Iterator[Span]:
    """Yield well-formed `CERTAIN_KINDS` matches, leftmost and non-overlapping per kind. Rejects aren't rescanned."""
    # Match emails from the @, because searching for the local part first takes quadratic time on long words.
    cursor = 0
    for match in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_LOCAL_CHARACTERS))
        cursor = match.end() if start < match.start() else match.start()
        if start < match.start():
            yield Span("email", start, match.end())
    for match in _DOTTED_QUAD.finditer(text):
        if all(
            len(octet) < 3 or (len(octet) == 3 and octet <= "255")
            for octet in _split_octets(match[0])
        ):
            yield Span("ip", *match.span())
    for match in _DIGIT_RUN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _INTERNATIONAL.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans, including obfuscated and mistyped forms. Candidates may overlap."""
    spans = {
        Span(kind, *match.span(1))
        for kind, pattern in _COMPILED_CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    for match in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL.search(
            text, max(0, match.start() - 65), match.start()
        ):
            spans.add(Span("email", local_part.start(), match.end()))
    return sorted(spans)


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its one-hot encoded kind, format features and context features."""
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(text, span),
        *_context_features(text, span),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends in a valid Luhn check digit."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _split_octets(address: str) -> list[str]:
    return [octet.lstrip("0") for octet in address.split(".")]


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_valid(kind: str, value: str) -> bool:
    """Return whether a candidate passes the validation for its kind, or False if the kind has none."""
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value.replace("[.]", ".")))
        except ValueError:
            return False
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    return (
        passes_luhn(_extract_digits(value))
        if kind == "card"
        else kind == "email" and bool(_TOP_LEVEL_DOMAIN.search(value))
    )


def _format_features(text: str, span: Span) -> list[float]:
    value = text[span.start : span.end]
    digit_group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    return [
        len(value),
        sum(digit_group_lengths),
        len(digit_group_lengths),
        digit_group_lengths[0],
        digit_group_lengths[-1],
        min(digit_group_lengths),
        max(digit_group_lengths),
        sum(map(str.islower, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(set(value)),
        *map(value.count, " -./:([+_@"),
        value.lower().count("dot"),
        value.startswith("0"),
        not value.strip(string.hexdigits),
        bool(_DATE.match(value)),
        _is_valid(span.kind, value),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + CONTEXT_CHARS]

    def score_cue_proximity(kind: str) -> int:
        return max(
            (
                CONTEXT_CHARS - len(before) + cue.end()
                for cue in _CUE_PATTERNS[kind].finditer(before)
            ),
            default=0,
        )

    return [
        score_cue_proximity(span.kind),
        score_cue_proximity("harmless"),
        before[-1:].isalpha() or after[:1].isalpha(),
        before[-2:-1].isdigit()
        and before[-1] != " "
        or after[1:2].isdigit()
        and after[0] != " ",
        before[-2:-1].isdigit() or after[1:2].isdigit(),
        before.endswith(("'", '"')),
        before.rstrip("\"' ").endswith(("=", ":")),
        before.endswith(("/", "#", "$")),
        bool(_UNIT.match(after)),
    ]

"""Tokenize an HTML page into text runs and tags, with each tag identified by its path from the root.

A token's `code` is a 63-bit hash. The upper half identifies the element, so text shares it with its enclosing tags,
and the two lowest bits encode the token kind. Malformed HTML is repaired just enough to balance the tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

from xxhash import xxh32_intdigest, xxh64_intdigest

CONTAINER, OPEN, CLOSE, TEXT = range(4)
KIND_MASK = 3
ELEMENT_SHIFT = 32
ROLE_CACHE_SIZE = 50_000

# HTML tags grouped by how they affect text extraction.
_HIDDEN_TAGS = "script style title textarea noscript template iframe svg".split()
_VOID_TAGS = frozenset(
    "area base col embed head html img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp select "
    "small span strike strong sub sup time tt u var".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select video".split()
)

# Open elements that each start tag implicitly closes. Any other block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Prefixes of CSS classes that describe a page or its layout rather than the element.
_MODIFIER_PREFIXES = ("has", "with", "no", "tag", "category")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
    rf"|({'|'.join(_HIDDEN_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTES = re.compile("class|hidden|id|role|style", re.IGNORECASE)


class Role(NamedTuple):
    """Properties shared by all elements with the same DOM path.

    `block` is the tag name of the nearest non-inline element. `article` is the code of the nearest article or main
    element, or 0. `furniture` is the code of the nearest element labelled as boilerplate (menu, ad, etc.), -1 inside
    an element that is boilerplate by tag, and 0 otherwise. `link` and `headline` are true inside `a` and `h1` respectively.
    """

    code: int
    name: str
    block: str
    article: int
    furniture: int
    link: bool
    headline: bool


class Token(NamedTuple):
    """A tag or a run of text. Runs with the same `block` number belong to one paragraph."""

    code: int
    role: Role
    block: int = 0
    text: str = ""


def end_tag_code(code: int) -> int:
    """Return the code of the end tag that matches a start tag."""
    return code & ~KIND_MASK | CLOSE


class PageTokenizer:
    """HTML tokenizer that caches element roles across pages."""

    def __init__(self):
        self._roles: dict[tuple[int, int, str, str], Role] = {}

    def tokens(self, markup: str | None) -> list[Token]:
        """Tokenize a page, skipping scripts, styles and comments and decoding character references."""
        if len(self._roles) > ROLE_CACHE_SIZE:
            self._roles.clear()
        state = _ParseState()
        parts = _MARKUP.split(markup or "")
        state.add_text(parts[0].lstrip("\ufeff"))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(state, slash, tag.lower(), attributes)
            if text:
                state.add_text(text)
        while len(state.open) > 1:
            state.close()
        return _unmark_article_boilerplate(state.tokens)

    def _add_tag(
        self, state: _ParseState, slash: str, tag: str, attributes: str
    ) -> None:
        if tag == "br":
            state.add_text(" ")
        elif slash:
            state.close_through(tag)
        elif tag not in _VOID_TAGS:
            while tag not in _INLINE_TAGS and state.open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ("p",)):
                state.close()
            parent = state.open[-1]
            relevant_attributes = (
                attributes
                if attributes and _RELEVANT_ATTRIBUTES.search(attributes)
                else ""
            )
            key = (parent.code, parent.furniture, tag, relevant_attributes)
            if key not in self._roles:
                self._roles[key] = _build_role(parent, tag, relevant_attributes)
            state.start(self._roles[key])
            if tag == "hr":
                state.close()


class _ParseState:
    """Parser state for one page: the emitted tokens and the stack of open elements."""

    def __init__(self):
        self.tokens: list[Token] = []
        self.open = [Role(0, "", "", 0, 0, False, False)]
        self._open_names: Counter[str] = Counter()
        self._block, self._space = 0, ""

    def start(self, role: Role) -> None:
        self.open.append(role)
        self._open_names[role.name] += 1
        self._block += role.name == role.block
        self.tokens.append(Token(role.code, role))

    def close(self) -> str:
        role = self.open.pop()
        self._open_names[role.name] -= 1
        self._block += role.name == role.block
        self.tokens.append(Token(end_tag_code(role.code), role))
        return role.name

    def close_through(self, tag: str) -> None:
        while self._open_names[tag] and self.close() != tag:
            pass

    def add_text(self, raw_text: str) -> None:
        text = _decode_entities(raw_text)
        if not (content := text.strip()):
            self._space += text[:1]
            return
        role = self.open[-1]
        code = (
            role.code >> ELEMENT_SHIFT << ELEMENT_SHIFT
            | xxh32_intdigest(content.encode())
            | TEXT
        )
        self.tokens.append(Token(code, role, self._block, self._space + text))
        self._space = ""


def _unmark_article_boilerplate(tokens: list[Token]) -> list[Token]:
    """Ignore a label such as 'sidebar-left' or 'comments-open' that would exclude the only article with a headline."""
    headline_roles = [
        token.role for token in tokens if token.role.headline and token.role.article
    ]
    if not headline_roles or any(role.furniture <= 0 for role in headline_roles):
        return tokens
    mislabelled_key = (headline_roles[0].article, headline_roles[0].furniture)
    return [
        Token(
            code,
            (
                role._replace(furniture=0)
                if (role.article, role.furniture) == mislabelled_key
                else role
            ),
            *rest,
        )
        for code, role, *rest in tokens
    ]


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references to stay under Python's int parsing limit; they are out of range anyway.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _build_role(parent: Role, tag: str, attributes: str) -> Role:
    values = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = (
        " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
        if tag != "body"
        else []
    )
    # Use only the first label and strip digits, since later classes and digits tend to vary between pages.
    path = f"{tag} {re.sub('[0-9]+', '', labels[0]) if labels else ''}"
    code = xxh64_intdigest(path.encode(), parent.code) >> 3 << 2 | (
        CONTAINER if tag in _CONTAINER_TAGS else OPEN
    )

    label_words = (re.split("[^a-z]+", label) for label in labels if tag != "main")
    has_boilerplate_label = any(
        words[0] not in _MODIFIER_PREFIXES and _BOILERPLATE_KEYWORDS.intersection(words)
        for words in label_words
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    inherited_boilerplate = 0 if tag == "main" else parent.furniture
    in_boilerplate_tag = (
        inherited_boilerplate < 0
        or is_hidden
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and not parent.article)
    )
    return Role(
        code,
        tag,
        block=parent.block if tag in _INLINE_TAGS else tag,
        article=code if tag in ("article", "main") else parent.article,
        furniture=(
            -1
            if in_boilerplate_tag
            else code if has_boilerplate_label else inherited_boilerplate
        ),
        link=parent.link or tag == "a",
        headline=parent.headline or tag == "h1",
    )

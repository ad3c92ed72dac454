"""Extract main text by inferring each host's template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together have the same count on every page, so they share an occurrence vector.

1. Hash each token's occurrence vector over its host's pages into a fingerprint. Frequent tokens with the same
   fingerprint form a class. Exact and near duplicates count as one page, since their shared content is the article.
2. Validate the classes: their tokens must always appear in the same order and nest in one slot of the enclosing
   classes. The valid classes form the template; everything between their tokens is data.
3. Locate the article using the innermost template element that usually contains most of the data. The main text is
   all data in the nearest container that encloses both that element and the headline.

Every step pre-aggregates within its tasks, so no task has to hold all of a host's pages, and HTML is only shuffled
when the templates are too large to broadcast.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, compress, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.functions.sql_text import column
from tarn.llm.batches import map_chunks
from tarn.llm.html_tokens import (
    CLOSE,
    CONTAINER,
    ELEMENT_SHIFT,
    KIND_MASK,
    TEXT,
    PageTokenizer,
    Token,
    end_tag_code,
)
from tarn.llm.urls import extract_host
from tarn.operators.lookup import join_lookup
from tarn.storage.work import materialize

# Minimum fraction of a page's prose that a container must hold to locate the article.
MAIN_TEXT_THRESHOLD = 2 / 3
# Minimum fraction of a host's pages that a text must appear on to count as template boilerplate.
BOILERPLATE_THRESHOLD = 0.6
# Fraction of a page's shingles that other pages must contain for it to be a duplicate, and the number compared.
DUPLICATE_THRESHOLD = 0.5
SKETCH_SIZE = 64

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_TOKENIZED_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "codes": _LONGS,
        "prose": _INTS,
        "token": _LONGS,
        "count": _INTS,
        "sketch": _LONGS,
    }
)
_LAYOUT_KEY = ["host", "class", "support", "parent", "layout", "place", "token"]
_LAYOUT_SCHEMA = pa.schema(
    {
        name: pa.string() if name == "host" else pa.int64()
        for name in [*_LAYOUT_KEY, "pages", "main"]
    }
)


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds and input column names for template inference.

    A class must appear on at least `min_pages` pages and `min_share` of its host's pages, with the same layout on
    at least an `agreement` fraction of those. Pages are counted after deduplication. `min_share` also caps template
    size at 1 / `min_share` times the token count of an average page.
    """

    min_pages: int = 4
    min_share: float = 0.1
    agreement: float = 0.9
    id_column: str = "page_id"
    url: str = "url"
    markup: str = "html"


def infer_templates(
    pages_df: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Infer each host's template and return one row per template token.

    `class` and `place` give the equivalence class of `token` and its position in that class. `parent` is the token
    after which the class is nested, or 0. `holds_main` flags start tags of elements that usually contain the main text.
    """
    with_host_df = (
        _normalize_pages(pages_df, config).where("host != ''").select("host", "text")
    )
    tokenized_df = map_chunks(
        with_host_df, _tokenize, from_arrow_schema(_TOKENIZED_SCHEMA)
    )
    tokenized_df = materialize(
        tokenized_df.withColumn("page", F.monotonically_increasing_id()), "tokens"
    )
    tokenized_df = tokenized_df.join(
        materialize(_deduplicate_pages(tokenized_df), "originals"), "page", "semi"
    )
    classes_df = materialize(_find_equivalence_classes(tokenized_df, config), "classes")
    return (
        join_lookup(
            tokenized_df.select("host", "page", "codes", "prose"),
            classes_df,
            ["host"],
            "inner",
        )
        .mapInArrow(_count_layouts, from_arrow_schema(_LAYOUT_SCHEMA))
        .groupBy(_LAYOUT_KEY)
        .agg(F.sum("pages").alias("pages"), F.sum("main").alias("main"))
        .where(F.col("pages") >= config.agreement * F.col("support"))
        .selectExpr(
            "host",
            "class",
            "parent",
            "place",
            "token",
            "2 * main > pages AS holds_main",
        )
    )


def extract_main_text(
    pages_df: DataFrame,
    templates_df: DataFrame,
    config: TemplateConfig = TemplateConfig(),
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `by_template` (whether a template located it) for each input row.

    Text blocks are whitespace-normalized and joined in document order by two newlines. Template boilerplate is
    removed, as are elements marked as menus, ads, forms, comments and similar. All other text is kept within the
    nearest container that encloses both the headline and most of the prose; anything outside it is treated as a
    sidebar. If only the page itself encloses both, or it has neither a heading nor an article element, the whole
    page is kept except for top-level containers that hold only links.

    Pages with no matching template fall back to single-page heuristics. This covers pages with no host, hosts with
    too few pages or only duplicates, and rare layouts. Null or empty HTML yields empty text, pages are never
    truncated, duplicate rows each get a result, and empty input yields empty output.
    """
    host_templates_df = templates_df.groupBy("host").agg(
        F.collect_list(F.expr(f"IF(token & {KIND_MASK} = {TEXT}, token, NULL)")).alias(
            "wording"
        ),
        F.collect_list(F.expr("IF(holds_main, token, NULL)")).alias("holders"),
        F.collect_list(
            F.expr(
                f"IF(token & {KIND_MASK} = {CONTAINER} AND NOT holds_main, token, NULL)"
            )
        ).alias("sides"),
    )
    with_template_df = join_lookup(
        _normalize_pages(pages_df, config),
        materialize(host_templates_df, "templates"),
        ["host"],
    )
    return map_chunks(
        with_template_df,
        _extract_batches,
        "page_id long, url string, text string, by_template boolean",
    )


def find_nested_classes(
    codes: Sequence[int], class_by_token: Mapping[int, int]
) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Find the classes that are consistently ordered and nested on one page, outermost first.

    Yields the class ID, the parent token whose slot contains the class, and the class's tokens in order.
    """
    positions_by_class = defaultdict(list)
    for position, code in enumerate(codes):
        if code in class_by_token:
            positions_by_class[class_by_token[code]].append(position)
    slots = [-1] * len(codes)
    for class_id, positions in positions_by_class.items():
        sequence = tuple(codes[position] for position in positions)
        order = tuple(dict.fromkeys(sequence))
        occurrences = list(batched(positions, len(order)))
        if sequence != order * len(occurrences):
            continue
        if any(
            slots[position] != slots[occurrence[0]]
            for occurrence in occurrences
            for position in occurrence
        ):
            continue
        parent = slots[positions[0]]
        for occurrence in occurrences:
            for start, stop in pairwise(occurrence):
                slots[start:stop] = [start] * (stop - start)
        yield class_id, codes[parent] if parent >= 0 else 0, order


def _normalize_pages(pages_df: DataFrame, config: TemplateConfig) -> DataFrame:
    url = column(config.url).cast("string")
    return pages_df.select(
        column(config.id_column).cast("long").alias("page_id"),
        url.alias("url"),
        extract_host(url).alias("host"),
        column(config.markup).cast("string").alias("text"),
    )


def _deduplicate_pages(tokenized_df: DataFrame) -> DataFrame:
    """Return one `page` per distinct article on a host, keeping pages whose shingles are mostly on no earlier page.

    Pages are ordered by content hash, so the result doesn't depend on row order or partitioning. Each shingle is
    assigned to the first page that contains it, which avoids pairwise comparison however many duplicates there are.
    """
    hashed_df = tokenized_df.withColumn("content", F.xxhash64("host", "codes"))
    distinct_df = hashed_df.groupBy("content").agg(
        F.min("page").alias("page"), F.max(F.size("sketch")).alias("passages")
    )
    first_seen_counts_df = (
        hashed_df.select("host", "content", F.explode("sketch").alias("passage"))
        .groupBy(F.xxhash64("host", "passage"))
        .agg(F.min("content").alias("content"))
        .groupBy("content")
        .agg(F.count("*").alias("own"))
    )
    return (
        distinct_df.join(first_seen_counts_df, "content")
        .where(f"passages - own < {DUPLICATE_THRESHOLD} * passages")
        .select("page")
    )


def _find_equivalence_classes(
    tokenized_df: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return each host's equivalence `classes`, with the tokens and support (page count) of each."""
    vectors_df = (
        tokenized_df.select("host", "page", F.inline(F.arrays_zip("token", "count")))
        .groupBy("host", "token")
        .agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
            F.count("*").alias("support"),
        )
        .where(F.col("support") >= config.min_pages)
    )
    page_counts_df = materialize(
        tokenized_df.groupBy("host").agg(F.count("*").alias("pages")), "hosts"
    )
    frequent_df = join_lookup(
        materialize(vectors_df, "vectors"), page_counts_df, ["host"]
    )
    # Text is boilerplate only if it appears on most pages and always co-occurs with its enclosing element. This
    # preserves passages that many articles quote.
    min_support_ratio = F.when(
        F.expr(f"token & {KIND_MASK} = {TEXT}"), BOILERPLATE_THRESHOLD
    ).otherwise(config.min_share)
    elements = F.collect_set(
        F.expr(f"IF(token & {KIND_MASK} = {TEXT}, NULL, token >> {ELEMENT_SHIFT})")
    )
    anchored_tokens = F.expr(
        f"filter(tokens, token -> array_contains(elements, token >> {ELEMENT_SHIFT}))"
    )
    return (
        frequent_df.where(F.col("support") >= min_support_ratio * F.col("pages"))
        .groupBy("host", "vector", "support")
        .agg(F.collect_list("token").alias("tokens"), elements.alias("elements"))
        .where("size(elements) > 0")
        .withColumn("tokens", anchored_tokens)
        .groupBy("host")
        .agg(F.collect_list(F.struct("support", "tokens")).alias("classes"))
    )


def _count_prose_chars(tokens: Iterable[Token]) -> list[int]:
    """Count the prose characters in each token. Links and boilerplate elements count as 0."""
    return [
        0 if token.role.furniture or token.role.link else len(token.text)
        for token in tokens
    ]


def _compute_minhash_sketch(
    tokens: Sequence[Token], prose_lengths: Sequence[int]
) -> list[int]:
    """Return the bottom-k hashes of the 16-byte shingles in a page's prose, or in its article if one has a headline."""
    runs = list(compress(tokens, prose_lengths))
    if any(run.role.headline and run.role.article for run in runs):
        runs = [run for run in runs if run.role.article]
    text = b" ".join(" ".join(run.text for run in runs).lower().encode().split()).ljust(
        16
    )
    half_shingles = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    hashes = np.sort(
        _splitmix64(_splitmix64(half_shingles[:-8]) ^ half_shingles[8:]).view(np.int64)
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])][:SKETCH_SIZE].tolist()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer = PageTokenizer()
    for batch in batches:
        rows = []
        for host, markup in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
            tokens = tokenizer.tokens(markup)
            codes = [token.code for token in tokens]
            counts = Counter(codes)
            prose_lengths = _count_prose_chars(tokens)
            rows.append(
                (
                    host,
                    codes,
                    prose_lengths,
                    list(counts),
                    list(counts.values()),
                    _compute_minhash_sketch(tokens, prose_lengths),
                )
            )
        yield _to_record_batch(rows, _TOKENIZED_SCHEMA)


def _find_main_containers(
    codes: Sequence[int],
    prose_lengths: Sequence[int],
    boilerplate_codes: Collection[int],
) -> set[int]:
    """Return the containers that occur once on a page and hold most of its prose, ignoring `boilerplate_codes`."""
    prefix_sums = list(
        accumulate(
            0 if code in boilerplate_codes else length
            for code, length in zip(codes, prose_lengths)
        )
    )
    positions = {code: position for position, code in enumerate(codes)}
    counts = Counter(codes)
    return {
        code
        for code, position in positions.items()
        if code & KIND_MASK == CONTAINER
        and counts[code] == 1
        and prefix_sums[positions[end_tag_code(code)]] - prefix_sums[position]
        >= MAIN_TEXT_THRESHOLD * prefix_sums[-1]
        > 0
    }


def _count_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages per class, layout and token, both in total and where the token's element holds the main text."""
    for batch in batches:
        host_cache: dict[str, tuple[dict[int, int], dict[int, int]]] = {}
        layout_counts: Counter[tuple] = Counter()
        for row_index, host in enumerate(batch["host"].to_pylist()):
            if host not in host_cache:
                classes = {
                    min(eq_class["tokens"]): eq_class
                    for eq_class in batch["classes"][row_index].as_py()
                }
                class_by_token = {
                    token: class_id
                    for class_id, eq_class in classes.items()
                    for token in eq_class["tokens"]
                }
                host_cache[host] = class_by_token, {
                    class_id: eq_class["support"]
                    for class_id, eq_class in classes.items()
                }
            class_by_token, support = host_cache[host]
            codes, prose_lengths = (
                batch[name][row_index].values.to_numpy().tolist()
                for name in ("codes", "prose")
            )
            main_containers = _find_main_containers(
                codes, prose_lengths, class_by_token
            )
            for class_id, parent, order in find_nested_classes(codes, class_by_token):
                layout_counts[
                    host,
                    class_id,
                    support[class_id],
                    parent,
                    order,
                    frozenset(main_containers.intersection(order)),
                ] += 1
        rows = [
            (
                *key,
                hash(order),
                position,
                token,
                page_count,
                page_count * (token in main_containers),
            )
            for (*key, order, main_containers), page_count in layout_counts.items()
            for position, token in enumerate(order)
        ]
        yield _to_record_batch(rows, _LAYOUT_SCHEMA)


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer = PageTokenizer()
    for batch in batches:
        pages = zip(
            *(
                batch[name].to_pylist()
                for name in ("text", "wording", "holders", "sides")
            )
        )
        results = [
            _extract_page_text(
                tokenizer.tokens(markup), *(set(codes or ()) for codes in template)
            )
            for markup, *template in pages
        ]
        texts = _to_record_batch(
            results, pa.schema({"text": pa.string(), "by_template": pa.bool_()})
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *texts.columns],
            ["page_id", "url", *texts.schema.names],
        )


def _extract_page_text(
    tokens: list[Token],
    boilerplate_codes: set[int],
    main_containers: set[int],
    side_containers: set[int],
) -> tuple[str, bool]:
    codes = [token.code for token in tokens]
    by_template = not main_containers.isdisjoint(codes)
    if not by_template:
        prose_lengths = _count_prose_chars(tokens)
        if all(
            code in boilerplate_codes
            for code, length in zip(codes, prose_lengths)
            if length
        ):
            boilerplate_codes = set()
        main_containers, side_containers = (
            _find_main_containers(codes, prose_lengths, boilerplate_codes),
            set(),
        )
    tokens = [
        token
        for token in tokens
        if token.code not in boilerplate_codes
        or (token.role.headline and token.role.article)
    ]
    text_tokens = [
        token
        for token in _select_article_tokens(tokens, main_containers, side_containers)
        if token.text and not token.role.furniture
    ]
    blocks = (
        "".join(token.text for token in runs)
        for _, runs in groupby(text_tokens, lambda token: token.block)
    )
    return "\n\n".join(" ".join(block.split()) for block in blocks), by_template


def _select_article_tokens(
    tokens: list[Token], main_containers: set[int], side_containers: set[int]
) -> list[Token]:
    """Return all tokens of the article located by `main_containers`. `side_containers` are the template's other containers."""
    spans = _find_container_spans(tokens)
    matched_spans = [
        span for start, span in spans.items() if tokens[start].code in main_containers
    ]
    if not matched_spans:
        return tokens
    innermost = [
        span
        for span, next_span in zip(matched_spans, [*matched_spans[1:], None])
        if not (next_span and next_span.start in span)
    ]
    core_span = range(innermost[0].start, innermost[-1].stop)
    enclosing_spans = [
        span
        for span in reversed(spans.values())
        if core_span[0] in span and core_span[-1] in span
    ]
    enclosing_spans = [
        span for span in enclosing_spans if tokens[span.start].role.name != "body"
    ]
    article_span = next(
        (
            span
            for span in enclosing_spans
            if tokens[span.start].code == tokens[span.start].role.article
        ),
        None,
    )
    headline_position = _find_headline(tokens, article_span)

    # The template locates the text on most pages, but this page may also have text in markup that few others use.
    prose_lengths = _count_prose_chars(tokens)
    for span in _find_outermost_spans(
        span
        for start, span in spans.items()
        if tokens[start].code in side_containers and _are_disjoint(span, core_span)
    ):
        prose_lengths[span.start : span.stop] = [0] * len(span)
    prefix_sums = [0, *accumulate(prose_lengths)]

    def covers_article(span: range) -> bool:
        if article_span:
            return article_span.start in span and (
                headline_position is None or headline_position in span
            )
        has_main_text = (
            prefix_sums[span.stop] - prefix_sums[span.start]
            >= MAIN_TEXT_THRESHOLD * prefix_sums[-1]
        )
        return (
            has_main_text
            and headline_position is not None
            and headline_position in span
        )

    candidate_spans = list(filter(covers_article, enclosing_spans))
    if not candidate_spans:
        outer_span = enclosing_spans[-1] if enclosing_spans else core_span
        return _remove_link_lists(
            tokens,
            _find_outermost_spans(
                span for span in spans.values() if _are_disjoint(span, outer_span)
            ),
        )
    main_span = candidate_spans[0]
    if main_span != article_span:
        # Sidebars have their own container, so treat unwrapped sibling paragraphs as part of the article.
        direct_text_starts = _find_containers_with_direct_text(tokens, prose_lengths)
        main_span = next(
            (
                span
                for span in reversed(candidate_spans)
                if span.start in direct_text_starts
            ),
            main_span,
        )
    return tokens[main_span.start : main_span.stop]


def _find_container_spans(tokens: Sequence[Token]) -> dict[int, range]:
    """Map each container's start tag position to its token range, in document order."""
    spans, end_positions = {}, {}
    for position in reversed(range(len(tokens))):
        code = tokens[position].code
        if code & KIND_MASK == CLOSE:
            end_positions[code] = position
        elif code & KIND_MASK == CONTAINER:
            spans[position] = range(position, end_positions[end_tag_code(code)] + 1)
    return dict(reversed(spans.items()))


def _find_headline(tokens: Sequence[Token], article_span: range | None) -> int | None:
    """Return the position of the first highest-ranked heading, breaking ties in favor of `article_span`.

    On a page with no article element, a headline inside a header also counts, since it marks the article's start.
    """
    candidates, rank = [], None
    for position, (code, role, _, text) in enumerate(tokens):
        if not text and role.name in _HEADINGS:
            rank = None if code & KIND_MASK == CLOSE else role.name
        elif (
            text
            and rank
            and (not role.furniture or (role.headline and not article_span))
        ):
            candidates.append(
                (
                    rank,
                    bool(role.furniture),
                    position not in (article_span or ()),
                    position,
                )
            )
    return min(candidates)[-1] if candidates else None


def _find_containers_with_direct_text(
    tokens: Sequence[Token], prose_lengths: Sequence[int]
) -> set[int]:
    """Return the start positions of containers that have prose outside their nested containers."""
    direct_text_starts, stack = set(), []
    for position, token in enumerate(tokens):
        if token.code & KIND_MASK == CONTAINER:
            stack.append(position)
        elif stack and prose_lengths[position]:
            direct_text_starts.add(stack[-1])
        elif stack and token.code == end_tag_code(tokens[stack[-1]].code):
            stack.pop()
    return direct_text_starts


def _remove_link_lists(tokens: list[Token], spans: Iterable[range]) -> list[Token]:
    """Drop the tokens of any `spans` with neither prose nor a heading, treating them as unlabelled menus."""
    content_weights = (
        length or token.role.name in _HEADINGS
        for token, length in zip(tokens, _count_prose_chars(tokens))
    )
    prefix_sums = [0, *accumulate(content_weights)]
    keep_mask = [True] * len(tokens)
    for span in spans:
        if prefix_sums[span.start] == prefix_sums[span.stop]:
            keep_mask[span.start : span.stop] = [False] * len(span)
    return list(compress(tokens, keep_mask))


def _are_disjoint(left: range, right: range) -> bool:
    return left.stop <= right.start or right.stop <= left.start


def _find_outermost_spans(spans: Iterable[range]) -> Iterator[range]:
    """Yield the spans that aren't nested in another. `spans` must be in document order."""
    stop = 0
    for span in spans:
        if span.start >= stop:
            stop = span.stop
            yield span


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )

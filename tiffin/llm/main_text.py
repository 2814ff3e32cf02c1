"""Extract the main text of web pages as the highest-scoring span of word and tag tokens.

Words score positively and tags negatively, so the maximum-sum contiguous span has a high ratio of
text to markup (Pasternack and Roth, 2009). Token weights are learnt from labelled pages: those with
ground-truth text, or else those whose markup identifies the content, such as a single
``<article>``. Ground truth is also used to estimate how reliable such markup is. Without it, the
markup is a weak prior: the best span may extend past the marked element, or override it.

Each page is processed within its partition, in time and memory linear in its size. Only the token
counts used to fit the weights are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, length, lit, xxhash64

from tiffin.llm.frames import coalesce_empty
from tiffin.llm.markup import LINK_WORD, WORD, ParsedPage, Token, parse_page

# Default content odds for token kinds not seen in any labelled page. All other tags default to 1.
_PROSE_TAGS = "p br b i em strong code h1 h2 h3 h4 blockquote".split()
_DEFAULT_ODDS = {
    WORD: 9.0,
    LINK_WORD: 0.25,
    **{slash + name: 9.0 for name in _PROSE_TAGS for slash in ("", "/")},
}
_MAX_ODDS = 50.0
_PRIOR_MARK_ODDS = 3.0
_MAX_MARK_ODDS = 10_000.0
# Pseudo token kind that counts the words on which the marked span and ground truth agree or differ.
_MARK_AGREEMENT_KEY = "#mark"


@dataclass(frozen=True)
class TokenWeights:
    """Weights for scoring word and tag tokens.

    A word scores its probability of being content. A tag is penalized by ``tag_cost`` times its
    probability of not being content.

    Attributes:
        odds: the odds of being content, by token kind.
        markup_trust: on a page that marks its content, the odds are multiplied by this inside the
            marked span and divided by it outside. To override a titled ``<article>``, a span must
            score this many times as high as the best span inside it. At 1 the marked span is ignored.
    """

    odds: Mapping[str, float] = field(default_factory=dict)
    tag_cost: float = 3.25
    markup_trust: float = _PRIOR_MARK_ODDS

    def scores(self, page: ParsedPage) -> list[float]:
        """Score each token. A contiguous run of boilerplate is penalized as a single tag."""
        scores = []
        for i, (kind, count, _) in enumerate(page.tokens):
            if page.is_furniture[i]:
                is_first = i == 0 or not page.is_furniture[i - 1]
                kind, count = "aside", int(is_first)
            odds = self.odds.get(kind) or _DEFAULT_ODDS.get(kind, 1.0)
            if page.marked is not None:
                odds *= self.markup_trust if i in page.marked else 1 / self.markup_trust
            weight = odds if kind in (WORD, LINK_WORD) else -self.tag_cost
            scores.append(count * weight / (1 + odds))
        return scores


def fit_weights(
    pages: DataFrame,
    sample_pages: int = 5000,
    max_kinds: int = 1000,
    true_text: str | None = None,
) -> TokenWeights:
    """Fit token weights on labelled pages, sampled by the hash of ``page_id``.

    ``true_text`` names a column with the ground-truth main text of some pages. A page is skipped if
    that text is null or less than half of it is found on the page. Markup trust is the odds that the
    markup agrees with the ground truth. Without such a column, marked spans that contain most of
    their page's words serve as labels, and markup trust keeps its low default.

    ``sample_pages`` limits the number of labelled ids sampled, and ``max_kinds`` limits the model
    size. Rarer tags keep their default weight, as do all tokens if no page is labelled.
    """
    label = col(true_text) if true_text else expr("string(NULL)")
    candidates = pages.where(label != "") if true_text else pages
    hashed_pages = candidates.select(
        xxhash64("page_id"), coalesce_empty("html"), label
    ).toDF("lot", "html", "true_text")
    counts = (
        hashed_pages.where(
            col("lot") <= lit(_find_sample_hash_threshold(hashed_pages, sample_pages))
        )
        .drop("lot")
        .mapInArrow(_count_token_kinds, "kind string, content long, other long")
        .groupBy("kind")
        .agg(F.sum("content").alias("content"), F.sum("other").alias("other"))
    )
    sort_keys = (
        col("kind") != _MARK_AGREEMENT_KEY,
        expr("content + other").desc(),
        "kind",
    )
    counts_by_kind = {
        kind: totals for kind, *totals in counts.orderBy(*sort_keys).take(max_kinds)
    }
    agreed, disagreed = counts_by_kind.pop(_MARK_AGREEMENT_KEY, (0, 0))
    trust = agreed / max(disagreed, 1) if agreed or disagreed else _PRIOR_MARK_ODDS
    return TokenWeights(
        {
            kind: min(max((content + 1) / (other + 1), 1 / _MAX_ODDS), _MAX_ODDS)
            for kind, (content, other) in counts_by_kind.items()
        },
        markup_trust=min(max(trust, 1.0), _MAX_MARK_ODDS),
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    The text is empty for null or boilerplate-only pages. Malformed markup is parsed on a best-effort
    basis. Each input row produces one output row, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_batch],
            pa.string(),
        )

    text = arrow_udf(extract, "string")(coalesce_empty("html"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the text of a page's best span, expanded to whole blocks, with boilerplate removed."""
    tokens, is_boilerplate, *_ = page = parse_page(html)
    start, end = _select_content_span(page, weights)
    if start == end:
        return ""
    start, end = _expand_to_block_bounds(tokens, start, end)
    text_indices = (
        i
        for i in range(start, end)
        if not is_boilerplate[i] or _is_block_boundary(tokens[i])
    )
    return " ".join("".join(tokens[i].text for i in text_indices).split())


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the earliest maximum-sum subarray, which is empty if no sum is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, i + 1), running_sum
    return best_span


def _select_content_span(page: ParsedPage, weights: TokenWeights) -> tuple[int, int]:
    """Choose between the best-scoring span and the marked span, merging them if they overlap."""
    scores, marked = weights.scores(page), page.marked
    start, end = find_max_subarray(scores)
    if marked is None or weights.markup_trust <= 1:
        return start, end
    # Exclude the marked element's own tags, or block expansion would pull in adjacent text.
    text_indices = [i for i in marked if page.tokens[i].text.strip()]
    marked_start = text_indices[0]
    marked_end = text_indices[-1] + 1
    if page.is_titled_article:
        inner_scores = scores[marked.start : marked.stop]
        if sum(scores[start:end]) < weights.markup_trust * sum(
            inner_scores[slice(*find_max_subarray(inner_scores))]
        ):
            return marked_start, marked_end
    if start < marked_end and marked_start < end:
        return min(start, marked_start), max(end, marked_end)
    return start, end


def _expand_to_block_bounds(
    tokens: Sequence[Token], start: int, end: int
) -> tuple[int, int]:
    while start > 0 and not _is_block_boundary(tokens[start - 1]):
        start -= 1
    while end < len(tokens) and not _is_block_boundary(tokens[end]):
        end += 1
    return start, end


def _is_block_boundary(token: Token) -> bool:
    return token.text == " " and token.kind not in (WORD, LINK_WORD)


def _find_text_span(true_text: str, tokens: Sequence[Token]) -> range | None:
    """Align ``true_text`` to a token span by shared bigrams. Return None if under half matches."""
    if not (words := true_text.split()):
        return None
    true_ngrams = {*words, *pairwise(words)}

    def score_token(token: Token) -> int:
        token_words = token.text.split()
        return (
            len(token_words)
            if true_ngrams.issuperset([*token_words, *pairwise(token_words)])
            else -len(token_words)
        )

    match_scores = [score_token(token) for token in tokens]
    start, end = find_max_subarray(match_scores)
    if 2 * sum(match_scores[start:end]) < len(words):
        return None
    # The tags that open the first block and close the last are content too.
    start, end = _expand_to_block_bounds(tokens, start, end)
    return range(start - 1, end + 1)


def _get_labelled_span(page: ParsedPage, true_text: str | None) -> range | None:
    """Return the known content span. A marked span without most words may be a teaser, so is ignored."""
    if true_text is not None:
        return _find_text_span(true_text, page.tokens)
    if page.marked is None:
        return None
    word_margin = sum(
        count if i in page.marked else -count
        for i, (kind, count, _) in enumerate(page.tokens)
        if kind == WORD and not page.is_furniture[i]
    )
    return page.marked if word_margin > 0 else None


def _find_sample_hash_threshold(
    hashed_pages: DataFrame, sample_pages: int
) -> int | None:
    """Return the largest of the ``sample_pages`` smallest labelled-page hashes, or None if none exist.

    A page must be parsed to tell whether it is labelled, so the hash range searched starts small and
    grows until it contains enough labelled pages or covers the whole table.
    """
    fraction = 2 * sample_pages / max(hashed_pages.count(), 1)
    while True:
        sample = (
            hashed_pages
            if fraction >= 1
            else hashed_pages.where(col("lot") < int(fraction * 2**64) - 2**63)
        )
        min_hashes = (
            sample.mapInArrow(_extract_labelled_hashes, "lot long")
            .orderBy("lot")
            .limit(sample_pages)
        )
        n_labelled, threshold = min_hashes.agg(F.count("*"), F.max("lot")).first()
        if n_labelled == sample_pages or fraction >= 1:
            return threshold
        fraction *= 8


def _extract_labelled_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            page_hash.as_py()
            for page_hash, html, true_text in zip(*batch.columns, strict=True)
            if _get_labelled_span(parse_page(html.as_py()), true_text.as_py())
        ]
        yield pa.record_batch([pa.array(hashes, pa.int64())], ["lot"])


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content, other = Counter(), Counter()
        for html, true_text in zip(*batch.columns, strict=True):
            tokens, is_boilerplate, marked, _ = page = parse_page(html.as_py())
            labelled_span = _get_labelled_span(page, true_text.as_py())
            for i, (kind, count, _) in enumerate(tokens if labelled_span else ()):
                (content if i in labelled_span and not is_boilerplate[i] else other)[
                    kind
                ] += count
                if (
                    true_text.is_valid
                    and marked
                    and kind == WORD
                    and not is_boilerplate[i]
                ):
                    (content if (i in marked) == (i in labelled_span) else other)[
                        _MARK_AGREEMENT_KEY
                    ] += count
        if kinds := list(content + other):
            counts = ([counter[kind] for kind in kinds] for counter in (content, other))
            yield pa.record_batch([kinds, *counts], ["kind", "content", "other"])

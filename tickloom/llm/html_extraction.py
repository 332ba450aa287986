"""Extract main text from HTML by maximum-scoring subsequence (after Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, based on how often similar tokens appear in the
content of labelled pages. One linear scan finds the contiguous region with the highest total.

Tokens are grouped by kind and zone. The tag and class names that mark a zone as boilerplate, such
as a menu or an advert, are learned from the same pages, starting from a default list.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts, sanitise_text
from tickloom.llm.html_tokens import (
    DEFAULT_BOILERPLATE_NAMES,
    BLOCK_TAGS,
    FURNITURE,
    INLINE_TAGS,
    MAIN,
    OUTSIDE,
    UNMARKED,
    WORDS,
    tokenize,
)

# Penalty for a tag that is never content, in units of one definite content word. A menu or advert
# is penalised for its two enclosing tags but barely for its contents, so it cannot split an article.
_TAG_COST = {MAIN: 3.25, OUTSIDE: 3.25, UNMARKED: 3.25, FURNITURE: 0.001}
# Prior content probability for tokens not seen in the labelled pages, and the weight of that
# prior as a number of observations.
_CONTENT_PRIOR = {MAIN: 0.98, OUTSIDE: 0.1, UNMARKED: 0.1, FURNITURE: 0.001}
_PRIOR_PSEUDOCOUNT = 2
_PROSE_TAGS = (INLINE_TAGS - {"a"}) | set(
    "p br blockquote pre h1 h2 h3 h4 h5 h6".split()
)
# New names below this content probability are boilerplate. It is also the minimum word score on
# pages without a landmark, whose article may be in a block type that labelled pages use differently.
_LOW_PROBABILITY = 0.02
# Names are counted under a separate pseudo-zone. Only the most frequent short names are kept.
_NAMES = "names"
_MAX_NAMES = 100_000
_MAX_NAME_CHARS = 40
# Minimum score for a region to count as content, as a fraction of one definite content word.
_MIN_SCORE = 0.3


@dataclass(frozen=True)
class ContentWeights:
    """Word and tag scores keyed by (zone, kind), and the boilerplate names (``furniture``)."""

    scores: dict[tuple[str, str], float]
    furniture: frozenset[str]

    @classmethod
    def from_counts(
        cls, counts: dict[tuple[str, str], tuple[int, int]]
    ) -> "ContentWeights":
        """Build weights from a mapping of (zone, kind) to (content count, total count)."""

        def estimate_probability(zone: str, kind: str, prior: float) -> float:
            n_content, n_total = counts.get((zone, kind), (0, 0))
            return (n_content + _PRIOR_PSEUDOCOUNT * prior) / (
                n_total + _PRIOR_PSEUDOCOUNT
            )

        scores = {}
        for zone, cost in _TAG_COST.items():
            prose_prior = _CONTENT_PRIOR[MAIN if zone == UNMARKED else zone]
            min_word_score = _LOW_PROBABILITY if zone == UNMARKED else 0.0
            scores[zone, f"{WORDS}a"] = estimate_probability(
                zone, f"{WORDS}a", _CONTENT_PRIOR[zone]
            )
            for block in BLOCK_TAGS:
                scores[zone, WORDS + block] = max(
                    estimate_probability(zone, WORDS + block, prose_prior),
                    min_word_score,
                )
            for tag in (*BLOCK_TAGS, *INLINE_TAGS, "other"):
                prior = prose_prior if tag in _PROSE_TAGS else _CONTENT_PRIOR[zone]
                for kind in (tag, f"/{tag}"):
                    scores[zone, kind] = cost * (
                        estimate_probability(zone, kind, prior) - 1
                    )
        seen_names = (kind for zone, kind in counts if zone == _NAMES)
        boilerplate = {
            name
            for name in seen_names
            if estimate_probability(_NAMES, name, 0.5) < _LOW_PROBABILITY
        }
        boilerplate |= {
            name
            for name in DEFAULT_BOILERPLATE_NAMES
            if estimate_probability(_NAMES, name, 0.0) < 0.5
        }
        return cls(scores, frozenset(boilerplate))

    def main_text(self, html: str) -> str:
        """Return the text of the highest-scoring region, excluding any boilerplate inside it."""
        tokens, _ = tokenize(html, self.furniture)
        score, region = find_max_subarray(
            [self.scores[t.zone, t.kind] * t.size for t in tokens]
        )
        text = "".join([token.text for token in tokens[region]])
        return " ".join(text.split()) if score >= _MIN_SCORE else ""


def find_max_subarray(scores: Sequence[float]) -> tuple[float, slice]:
    """Return the maximum subarray sum and the first, shortest slice that attains it."""
    best_sum = 0.0
    best_slice = slice(0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_slice = slice(start, stop)
        elif running_sum <= 0:
            running_sum, start = 0.0, stop
    return best_sum, best_slice


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Keep the pages that have an ``article`` or ``main`` element and label it as their content.

    Adds ``content_start`` and ``content_end`` (0-based code points) for ``fit_content_weights``.
    """
    start = F.regexp_instr("html", F.lit(r"(?i)<(?:article|main)[\s>]"))
    end = F.length(F.regexp_extract("html", r"(?is)^(.*)</(?:article|main)\s*>", 1))
    labelled = pages.withColumns({"content_start": start, "content_end": end})
    return labelled.filter(F.col("content_start").between(1, F.col("content_end")))


def fit_content_weights(labelled: DataFrame) -> ContentWeights:
    """Fit weights by counting which tokens fall between ``content_start`` and ``content_end``.

    Rows with a null in either column or in ``html`` are ignored. Empty input yields the priors.
    Each token is also counted in the unmarked zone, to train weights for pages without a landmark.
    Only the 100,000 most frequent class names of up to 40 characters get a weight.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, start, end in zip(
                batch["html"], *(c.to_pylist() for c in batch.columns[1:])
            ):
                _count_page(counts, html.as_py(), start, end)
        if counts:
            columns = [*zip(*counts), list(counts.values())]
            yield pa.record_batch(columns, names=["zone", "kind", "is_content", "n"])

    pages = labelled.select("html", "content_start", "content_end").dropna()
    partial_counts = pages.withColumn("html", sanitise_text("html")).mapInArrow(
        count_tokens, "zone string, kind string, is_content boolean, n long"
    )
    fallback_zone = F.when(F.col("zone") == _NAMES, _NAMES).otherwise(UNMARKED)
    totals = (
        partial_counts.filter(F.length("kind") <= _MAX_NAME_CHARS)
        .withColumn("zone", F.explode(F.array_distinct(F.array("zone", fallback_zone))))
        .groupBy("zone", "kind")
        .agg(
            F.sum(F.col("n") * F.col("is_content").cast("int")),
            F.sum("n").alias("seen"),
        )
        .orderBy(F.col("zone") == _NAMES, F.desc("seen"), "kind")
    )
    return ContentWeights.from_counts(
        {row[:2]: row[2:] for row in totals.take(_MAX_NAMES)}
    )


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add the main ``text`` extracted from the full HTML, and its length as ``n_chars``.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces.
    Null, empty or boilerplate-only HTML yields an empty string. If two regions have the same score,
    the first is used. No shuffle is required.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [weights.main_text(html) for html in htmls.to_pylist()], pa.string()
        )

    extracted = pages.withColumn(
        "text", map_texts(sanitise_text("html"), extract, "string")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _count_page(counts: Counter, html: str, start: int, end: int) -> None:
    """Count a labelled page's tokens and names, by zone, kind and whether they are content.

    A contiguous content range cannot exclude an embedded advert, so elements with a default
    boilerplate name count as content only if they enclose the entire range.
    """
    tokens, elements = tokenize(html, DEFAULT_BOILERPLATE_NAMES)
    wrapper_names = {
        n
        for names, elem_start, elem_end in elements
        if elem_start <= start < end <= elem_end
        for n in names
    }
    if wrapper_names & DEFAULT_BOILERPLATE_NAMES:
        tokens, _ = tokenize(html, DEFAULT_BOILERPLATE_NAMES - wrapper_names)
    for offset, zone, kind, size, _ in tokens:
        counts[zone, kind, start <= offset < end and zone != FURNITURE] += size
    for names, elem_start, elem_end in elements:
        overlap = min(elem_end, end) - max(elem_start, start)
        is_default_boilerplate = not DEFAULT_BOILERPLATE_NAMES.isdisjoint(names)
        is_content = overlap >= end - start if is_default_boilerplate else overlap > 0
        counts.update((_NAMES, name, is_content) for name in names)

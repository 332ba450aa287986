"""Detect and redact credentials using three base regexes and a classifier for what they miss."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts, sanitise_text
from tickloom.llm.secret_model import AFTER_CHARS, BEFORE_CHARS, Candidate, SecretModel

BASE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "model"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(r"[0-9a-f][0-9a-f]{23,}")

# A candidate is a run of these characters containing a digit or a lower-to-uppercase transition.
# The pattern starts at that trigger, which is rare in prose, so prose is skipped quickly.
_RUN_CHARS = string.ascii_letters + string.digits + "+/_.-"
_RUN_FROM_TRIGGER = re.compile(
    r"[0-9A-Z](?:(?<=[0-9])|(?<=[a-z][A-Z]))[A-Za-z0-9+/_.-]*(?:==?(?!\w))?"
)
_MIN_CANDIDATE_CHARS = 8

# A value after a credential cue is also a candidate, regardless of length. It ends at its closing
# quote, at the host of a URL, or otherwise at the next whitespace, separator, bracket or quote.
_CUE = re.compile(
    r"""(?: pass(?:word|wd|phrase) | pwd | secret | token | credentials?
          | (?<![a-z]) (?:bearer | auth) | (?<=_) pass | (?<![a-z]) pass (?=["']?[ \t]*[:=])
          | (?:api|access|private) [ _-]? key )
        (?:[ _-]? key)?+
        (?: ["']? [ \t]*+ (?: => | := | [:=](?!=) | ===?(?=[ \t]*["']) ) [ \t]*+
          | [ \t]++ (?:is :? [ \t]++)?+ )
      | (?P<address> :// [^\s:/@]*+ : (?=[^\s/]+@) )""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
# Printable ASCII except those delimiters, plus Latin, Greek and Cyrillic letters. Scripts written
# without spaces terminate a value; otherwise it would extend to the end of the paragraph.
_UNQUOTED_CHAR = r"[!#-&*+\--:=?-Z\\^_a-z|~À-ԯ]"
_CUED_VALUE = re.compile(
    rf""""((?:\\.|[^"\n])*+)"|'((?:\\.|[^'\n])*+)'|["']?({_UNQUOTED_CHAR}+)(?<![.:])"""
)
_URL_PASSWORD = re.compile(r"([^\s/]+)@")
# Code in place of a literal value: a call, a subscript, a constant, a type or an operator.
_CODE = re.compile(
    r"[a-z_.]++[(\[]"
    rf"|(?:null|none|nil|undefined|true|false|string|str|bytes|int|[=!+*/|&-]+)[.:]?(?!{_UNQUOTED_CHAR})",
    re.IGNORECASE,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_at: long, probability: double>>"
_OFFSET_FIELDS = dict.fromkeys(["start", "end", "value_at"], pa.int64())
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), **_OFFSET_FIELDS, "probability": pa.float64()}
)


class Span(NamedTuple):
    """A finding's code point offsets, with ``end`` exclusive. Only model spans have a probability.

    For an assignment, ``start`` is the offset of the name and ``value_at`` that of the secret.
    """

    kind: str
    start: int
    end: int
    value_at: int
    probability: float | None = None


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column of the spans found in the full text, ordered by start, then kind.

    The kinds are ``assign`` (a name such as password, with its value), ``access`` (a cloud
    access key), ``hex`` (24 or more hexadecimal digits) and ``model``. The model scores every
    candidate and adds those that reach its threshold and are not already covered by base spans; it
    never removes a base span. Null or empty text yields no spans. No shuffle is required.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_secrets(texts.to_pylist(), model), pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.withColumn(
        "secrets", map_texts(sanitise_text(), scan_batch, _SPANS_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``mask``, merging overlapping spans.

    Assignments from a call or a subscript are treated as code and are not redacted. No rows are
    dropped. Texts without a secret, including nulls, are unchanged.
    """

    def redact_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        texts_with_spans = zip(texts, _find_secrets(texts, model))
        return pa.array(
            [_mask_spans(text, spans, mask) for text, spans in texts_with_spans],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(map_texts(sanitise_text(), redact_batch, "string"), "text")
    )


def find_base_spans(text: str) -> list[Span]:
    """Return each base pattern's leftmost matches. Only spans of different kinds can overlap."""
    assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    valid_assignments = (
        match for match in assignments if len(match[2]) >= _MIN_ASSIGNED_CHARS
    )
    return [
        *(Span("assign", *match.span(), match.start(2)) for match in valid_assignments),
        *(
            Span("access", *match.span(), match.start())
            for match in _ACCESS_KEY.finditer(text)
        ),
        *(
            Span("hex", *match.span(), match.start())
            for match in _HEX_RUN.finditer(text)
        ),
    ]


def candidates(
    text: str, known_spans: list[Span]
) -> Iterator[tuple[int, Candidate, bool]]:
    """Yield each candidate's start offset, the candidate, and whether ``known_spans`` cover it."""
    covered = np.zeros(len(text) if known_spans else 0, bool)
    for span in known_spans:
        covered[span.start : span.end] = True
    for start, end in sorted(
        {*_find_candidate_runs(text), *find_cued_values(text)},
        key=lambda bounds: (bounds[0], -bounds[1]),
    ):
        before = text[max(start - BEFORE_CHARS, 0) : start]
        after = text[end : end + AFTER_CHARS]
        candidate = Candidate(before, text[start:end], after)
        yield start, candidate, bool(known_spans and covered[start:end].all())


def find_cued_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each value after a credential cue, skipping nested ones."""
    last_end = 0
    for cue in _CUE.finditer(text):
        pattern = _URL_PASSWORD if cue["address"] else _CUED_VALUE
        if (
            cue.end() >= last_end
            and (match := pattern.match(text, cue.end()))
            and match[match.lastindex]
        ):
            start, last_end = match.span(match.lastindex)
            if not _CODE.match(text, cue.end()):
                yield start, last_end


def _find_candidate_runs(text: str) -> Iterator[tuple[int, int]]:
    last_end = 0
    for match in _RUN_FROM_TRIGGER.finditer(text):
        start = last_end + len(text[last_end : match.start()].rstrip(_RUN_CHARS))
        value = text[start : match.end()].rstrip(".")
        last_end = match.end()
        if len(value) >= _MIN_CANDIDATE_CHARS:
            yield start, start + len(value)


def _find_secrets(texts: list[str], model: SecretModel) -> list[list[Span]]:
    spans_per_text = [find_base_spans(text) for text in texts]
    batch_candidates = [
        (spans, *entry)
        for text, spans in zip(texts, spans_per_text)
        for entry in candidates(text, spans)
    ]
    probabilities = model.probabilities(
        [candidate for _, _, candidate, _ in batch_candidates]
    )
    for (spans, start, candidate, covered), probability in zip(
        batch_candidates, probabilities.tolist()
    ):
        end = start + len(candidate.value)
        already_reported = (
            spans and spans[-1].kind == MODEL_KIND and end <= spans[-1].end
        )
        if probability >= model.threshold and not covered and not already_reported:
            spans.append(Span(MODEL_KIND, start, end, start, probability))
    # Spans were collected in kind order, so the stable sort breaks ties by kind.
    return [sorted(spans, key=lambda span: span.start) for spans in spans_per_text]


def _mask_spans(text: str, spans: list[Span], mask: str) -> str | None:
    """Return the redacted text, or None if nothing is redacted, to avoid sending it to the JVM."""
    parts, last_end = [], 0
    spans = [
        s for s in spans if s.kind != "assign" or not _CODE.match(text, s.value_at)
    ]
    for span in sorted(spans, key=lambda span: span.value_at):
        if span.value_at >= last_end:
            parts += [text[last_end : span.value_at], mask]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]]) if spans else None

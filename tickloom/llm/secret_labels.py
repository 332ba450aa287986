"""Generate labelled secret findings for an unlabelled corpus.

Hand-labelled findings are the best training data, and can supplement or replace these.
All generated credentials are random and grant no access.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts, sanitise_text
from tickloom.llm.secret_model import AFTER_CHARS, BEFORE_CHARS
from tickloom.llm.secret_scan import find_base_spans, candidates, find_cued_values
from tickloom.llm.tables import bounded_sample, materialize

_FINDING_SCHEMA = "before string, value string, after string, is_secret boolean"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)

# Format placeholders: {x8} is 8 characters from alphabet x, and {x8-12} is 8 to 12 characters.
# {word} is a corpus word, and {Word} is a capitalised one. Alphabet n favours common letters.
_ALPHABETS = {
    "c": string.ascii_lowercase,
    "C": string.ascii_uppercase,
    "n": "".join(
        letter * (26 - rank) for rank, letter in enumerate("etaoinsrhldcumfpgwybvkxjqz")
    ),
    "d": string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "U": string.ascii_uppercase + string.digits,
    "l": string.ascii_lowercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "s": "!@#$%^&*?",
    "p": string.ascii_letters + string.digits + "!@#$%^&*?",
}
_PLACEHOLDER = re.compile(r"\{(?:([wW])ord|(\w)(\d+)(?:-(\d+))?)\}")

# Common key and token formats, labelled as secrets regardless of context.
_KEY_FORMATS = (
    "AKIA{U16}",
    "ASIA{U16}",
    "AIza{u35}",
    "ghp_{a36}",
    "glpat-{u20}",
    "npm_{a36}",
    "sk-{a32-48}",
    "sk_live_{a24}",
    "xoxb-{d12}-{a24}",
    "eyJ{u17-33}.eyJ{u20-60}.{u43}",
    "{a20-48}",
    "{l24-40}",
    "{b40}",
    "{b22}==",
    "{b43}=",
    "{h32-64}",
    "{H32-64}",
)
# Formats of numbers, addresses, dates, versions, paths and names, always labelled as benign.
# For an email address, the candidate is the part after the @.
_BENIGN_FORMATS = (
    "{d8-19}",
    "{d3}-{d4}",
    "+{d1-2}-{d3}-{d3}-{d4}",
    "{d1-3}.{d1-3}.{d1-3}.{d1-3}",
    "{d4-9}.{d2-6}",
    "20{d2}-{d2}-{d2}",
    "20{d2}-{d2}-{d2}T{d2}",
    "v{d1}.{d2}.{d1-2}-rc{d1}",
    "978-{d1}-{d4}-{d4}-{d1}",
    "{c3-10}.{d1-4}",
    "{word}.{word}{d1-4}",
    "{word}@{word}{d1}.{word}.org",
    "{c3-8}.{d1-3}@{c2-6}{d1-2}.{c4-12}.{c2-3}",
    "{c3-8}.{d1-3}@mail{d1}.{c4-12}.com",
    "{word}_{word}_{d1-4}.pdf",
    "{word}-{d1}.{d1-2}.{d1}",
    "{d4}-{d4}-{d4}-{d4}",
    "//{word}.org/{word}/{d2-6}",
    "/{word}/{word}{d1}/{word}",
    "{word}{Word}",
    "{word}.{Word}",
    "{Word}{Word}{Word}",
    "get{Word}{Word}By{Word}",
    "{word}-{word}-{word}-{d4}",
    "INV-{d4}-{d4-6}",
)
# Formats of URLs and code identifiers, and the cues that precede them.
_URL_FORMATS = (
    "//{c4-10}.com/{c3-8}/v{d1}/{c3-9}-{c3-9}",
    "//www.{word}.{c2-3}/{c2-9}/{word}{d1}/",
    "//{c3-8}.{c4-10}.org/20{d2}/{d2}/{c2-9}-{word}-{c2-9}-{c2-9}.html",
    "//{c4-9}.com/{Word}/{c3-9}/{c4-6}/{d2-6}",
    "//{c2}.{c5-9}.org/{c4}/{C1}{c3-9}_{Word}_{d4}",
    "//{c3-5}.{c4-9}.{c2-3}/{d1}/{c4-9}/{c2-12}.{c3-4}",
    "//{word}.io/{c3-6}/{c2-8}{C1}{c3-9}",
    "//{c3-8}.{c3-8}.{c3}/{c3-9}/{c3-9}/{c2-5}{d3-4}/{c3-9}_{c3-9}/{c3-9}.{c3}",
    "//{n3-9}.{c2-3}/{n3-6}/{C1}{n2-9}_{d1-4}",
)
_URL_CUES = (
    "https:",
    "https:",
    "http:",
    "(https:",
    '"https:',
    'href="http:',
    "see https:",
)
_CODE_FORMATS = (
    "{n2-8}{C1}{n3-9}",
    "{n2-8}{Word}{C1}{n2-9}",
    "{n2-9}.{n2-6}{C1}{n2-9}{C1}{n1-8}",
    "{C1}{n2-9}{C1}{n2-9}",
    "{C1}{n2-9}{C1}{n3-10}{Word}",
    "{C3-5}{n3-8}{C1}{n3-8}",
    "{Word}{C1}{n2-10}{C1}{n1-9}{C1}{n2-9}{C1}{n2-6}",
    "{n2-9}.{C1}{n3-8}{C1}{n3-9}",
    "{word}.{n2-8}.{Word}{C1}{n3-9}",
    "{n1-8}.{n3-9}{C1}{n3-9}.{n3-9}",
    "{n1-6}.{n3-9}{C2-4}",
    "{n3-6}{Word}.{n3-9}{C1}{n3-9}",
    "{n4}.{word}{C1}{n3-8}.{n0-6}_{n2-6}_{n3-8}",
    "_{C1}{n3-9}{C1}{n3-9}",
    "{n3-8}_{n3-6}{d1-3}",
    "{n2-8}.{n3-6}{d2}",
    "{C3-8}_{C1-8}{d1}_{C3-9}",
    "_{n2-8}_{n2-5}{d1-2}_{n3-9}",
    "{n3-6}/{n3-8}/{n2-8}{d1}/{Word}{C1}{n2-8}.{c2-4}",
)
_CODE_CUES = (
    "{n1-9} = ",
    "    {n2-9} = ",
    ", {n2-8}=",
    "{n2-12}(",
    "{n2-9}_{n2-9}, ",
    "{C1}{n3-9}, ",
    '{"',
    '{d1-3},"',
    '{n2-8}":"',
    '{l2-8}", "',
    " " * 20,
    "{n3-9}):\n        ",
    "\n          {n2-6} ",
)
# Formats that can only be classified from their context.
_AMBIGUOUS_FORMATS = (
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "{h8-20}",
    "{a8-14}",
    "{U8-14}",
    "{Word}{d2-4}{word}",
)
_SECRET_CUES = (
    "password is ",
    "password ",
    "passphrase: ",
    "pwd=",
    "DB_PASS=",
    "Bearer ",
    "auth: ",
    "api key ",
    "secret key is ",
    'SECRET_KEY = "',
    "access_key=",
    "private_key: '",
    "credential ",
    "token ",
    "--password ",
    "://admin:",
)
# Human-chosen passwords. Letter-only ones can be distinguished from prose only in an assignment.
_PASSWORD_FORMATS = (
    "{a1-4}{s1}{p4-12}",
    "{Word}{s1}{d1-4}",
    "{word}{d1-4}{s0-1}",
    "{U1}{s1}{l6}!",
)
_PASSPHRASE_FORMATS = ("{word}{word}{word}", "{word}-{word}", "{c6-24}")
_ASSIGNMENT_CUES = (
    "passphrase: ",
    "passphrase=",
    'passphrase = "',
    "pwd=",
    "pwd: ",
    "DB_PASS=",
    "password=",
    "password: ",
    'password": "',
    'SECRET_KEY = "',
    'pwd == "',
)
# Values containing spaces must be delimited by quotes.
_QUOTED_FORMATS = ("{word} {word} {word}", "{word} {word}")
_QUOTING_CUES = tuple(
    cue for cue in _SECRET_CUES + _ASSIGNMENT_CUES if cue.endswith(('"', "'"))
)
# Prose that mentions credentials, where the word after the cue is not a secret.
_PROSE_FORMATS = (
    "{word}",
    "{word}",
    "{Word}",
    "{c1-4}",
    "{c2-12}",
    "{d1-3}",
    "{word}!",
    "{word}?",
)
_PROSE_CUES = (
    "password ",
    "password is ",
    "passphrase ",
    "secret ",
    "secret is ",
    "token ",
    "token is ",
    "bearer ",
    "auth ",
    "credential ",
    "credentials ",
    "api key ",
    "private key is ",
    "pwd ",
)
_BENIGN_CUES = (
    "commit ",
    "revision ",
    "request id ",
    "order ",
    "invoice no. ",
    "build=",
    'id="',
    "uuid: ",
    "serial number ",
    "model ",
    "ticket #",
    "version: ",
    "tracking code ",
    "user ",
    "see ",
    "ref=",
)
_NEUTRAL_CUES = ("", "", "", "", '"', "(", "{d4} ", "\n", ") ", ': "')
_FALLBACK_PROSE = (
    "please find the latest report and all of its figures in our shared folder"
)

# Corpus candidates that are clearly benign: numbers, and words with a short number.
_BENIGN_VALUE = re.compile(
    r"[0-9.+/-]+|[A-Za-z._-]{3,}[0-9]{1,4}(?:[._-][A-Za-z._-]+)?"
)


def build_labelled_findings(
    docs: DataFrame, max_documents: int = 2000, planted: int = 18_000, seed: int = 0
) -> DataFrame:
    """Build labelled training findings from a sample of at most ``max_documents`` documents.

    Sampled candidates are labelled secret if a base pattern covers them, benign if clearly
    harmless, and are otherwise dropped. Another ``planted`` synthetic credentials and look-alikes
    are generated from known formats, with words from the sample as context. An empty corpus
    yields only synthetic findings.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        findings = [list(_label_candidates(text)) for text in texts.to_pylist()]
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    sample = materialize(bounded_sample(docs.select("doc_id", "text"), max_documents))
    words = sample.select(
        "doc_id", F.posexplode(F.split("text", r"\s+")).alias("place", "word")
    )
    sampled_words = bounded_sample(
        words.filter(F.length("word").between(1, BEFORE_CHARS)), planted
    )
    context_words = [
        row.word for row in sampled_words.collect()
    ] + _FALLBACK_PROSE.split()
    placeholder_words = [
        word.lower()
        for word in context_words
        if word.isascii() and word.isalpha() and len(word) > 2
    ]

    def generate_batch(row_ids: pa.Array) -> pa.Array:
        rngs = (random.Random(f"{seed} {row_id}") for row_id in row_ids.to_pylist())
        return pa.array(
            [
                _generate_synthetic_finding(rng, context_words, placeholder_words)
                for rng in rngs
            ],
            _FINDING_ARROW_TYPE,
        )

    findings_col = map_texts(
        sanitise_text(), label_batch, f"array<struct<{_FINDING_SCHEMA}>>"
    )
    synthetic_findings = docs.sparkSession.range(planted).select(
        F.arrow_udf(generate_batch, _FINDING_SCHEMA)("id").alias("f")
    )
    return materialize(
        sample.select(F.inline(findings_col)).union(synthetic_findings.select("f.*"))
    )


def _label_candidates(text: str) -> Iterator[tuple[str, str, str, bool]]:
    cued_starts = {start for start, _ in find_cued_values(text)}
    for start, candidate, covered in candidates(text, find_base_spans(text)):
        if covered or (
            start not in cued_starts and _BENIGN_VALUE.fullmatch(candidate.value)
        ):
            yield (*candidate, covered)


def _generate_synthetic_finding(
    rng: random.Random, context_words: list[str], placeholder_words: list[str]
) -> tuple[str, str, str, bool]:
    def fill_placeholder(match: re.Match) -> str:
        word_case, alphabet, min_length, max_length = match.groups()
        if word_case:
            return (
                rng.choice(placeholder_words).capitalize()
                if word_case == "W"
                else rng.choice(placeholder_words)
            )
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    def generate_context() -> str:
        """Generate prose, sometimes with look-alikes or in uppercase so neither implies a secret."""
        words = rng.choices(context_words, k=rng.choice([0, 1, 6, 6, 6]))
        if rng.random() < 0.25:
            words = [
                *words[: rng.randint(0, 1)],
                _PLACEHOLDER.sub(fill_placeholder, rng.choice(_BENIGN_FORMATS)),
            ]
            rng.shuffle(words)
        return " ".join(words).upper() if rng.random() < 0.1 else " ".join(words)

    is_secret = rng.random() < 0.45
    is_ambiguous = rng.random() < 0.3
    if is_secret:
        formats = _KEY_FORMATS
        cues = _SECRET_CUES + (() if is_ambiguous else 2 * _NEUTRAL_CUES)
    else:
        formats = _BENIGN_FORMATS
        cues = _BENIGN_CUES + 2 * _NEUTRAL_CUES
    if is_ambiguous:
        formats = _AMBIGUOUS_FORMATS
    elif rng.random() < 0.3:
        password_variants = [
            (_PASSWORD_FORMATS, _SECRET_CUES + _ASSIGNMENT_CUES),
            (_PASSPHRASE_FORMATS, _ASSIGNMENT_CUES),
            (_QUOTED_FORMATS, _QUOTING_CUES),
        ]
        formats, cues = (
            rng.choice(password_variants)
            if is_secret
            else (_PROSE_FORMATS, _PROSE_CUES)
        )
    elif not is_secret and rng.random() < 0.4:
        formats, cues = _CODE_FORMATS, _CODE_CUES
    elif not is_secret and rng.random() < 0.25:
        formats, cues = _URL_FORMATS, _URL_CUES
    local_part = ""
    at_sign = ""
    value = _PLACEHOLDER.sub(fill_placeholder, rng.choice(formats))
    if not is_secret:
        local_part, at_sign, value = (
            value.upper() if rng.random() < 0.15 else value
        ).rpartition("@")
    cue = _PLACEHOLDER.sub(fill_placeholder, rng.choice(cues))
    cue = rng.choice([cue, cue, cue.capitalize(), cue.upper()]) + local_part + at_sign
    terminator = (
        cue[-1]
        if cue.endswith(('"', "'"))
        else rng.choice(["", "", "", ".", ",", "@", "\n"])
    )
    if cue.startswith("://"):
        terminator = "@"
    elif not terminator and rng.random() < 0.3:
        terminator = rng.choice(
            [")", ":", "(", "):"] if cues is _CODE_CUES else [")", ";"]
        )
    left_context = generate_context()
    right_context = generate_context()
    return (
        f"{left_context} {cue}"[-BEFORE_CHARS:],
        value,
        f"{terminator} {right_context}"[:AFTER_CHARS],
        is_secret,
    )

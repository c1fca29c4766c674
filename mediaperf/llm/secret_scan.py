"""Detect credentials using regex patterns and a compression-based novelty score.

A string that follows a sensitive keyword is compressed with zstandard, using a dictionary of common
identifiers and the surrounding text. Names, placeholders and prose match the dictionary and compress
to a few bytes. A randomly generated key has no matches and does not compress.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.llm.arrays import split_batches_by_bytes
from mediaperf.llm.corpus import doc_id, sanitize_text, with_text

# Known secret formats: kind -> (regex, minimum length of its last capture group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL = "novel"

# Words commonly used in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin application authentication authorization bearer bucket cache callback certificate
    change changeme client cluster config configuration connection container content context controller create
    credential current customer database default delete description development directory document dummy encoded
    encryption endpoint environment example expiration export factory filename format function generate getenv handler
    header here identifier insert instance internal invalid length localhost manager message method missing number
    object options parameter password path placeholder policy private process production profile project property
    provider public random redacted refresh replace repository request required resource response result sample secret
    security server service session settings signature signing staging storage string system template test timeout
    token undefined unknown update username validate value variable version your
    abcdefghijklmnopqrstuvwxyz 01234567890
""".split()

# Keywords that indicate a credential, and service-specific key prefixes.
_SENSITIVE = re.compile(
    r"password|passwd|passphrase|secret|token|credential|authorization|bearer|signature|api_?key|private"
    r"|(?<![a-z])(?:key|auth|pwd|pass|salt)(?![a-z])|(?-i:(?<=[a-z])(?:Key|Auth)(?![a-z]))"
    r"|(?-i:\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ))",
    re.IGNORECASE,
)
_MIN_KEY_CHARS = 16
_CANDIDATE = re.compile(
    rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{_MIN_KEY_CHARS},}}={{0,2}}"
)
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Match a private key body up to its END marker. If truncated, match as long as headers, base64 or escapes continue.
_KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
    r"((?:(?!-----BEGIN |-----END ).)*+(?=-----END )|"
    r"(?:(?:Proc-Type|DEK-Info): *[\w,-]+|(?!-----)[A-Za-z0-9+/_=\s\\-])*+)",
    re.DOTALL,
)
# Within a key body, match an escaped line break or a base64 line, which may contain JSON-escaped slashes.
_KEY_LINE = re.compile(r"\\++(?!/)[nrt]?|((?:[A-Za-z0-9+/_-]|\\++/)++={0,2})")
_SEPARATORS = re.compile(r"(?:\\[nrt]|\W)*+")
# Passwords in assignments and URL userinfo. They can be shorter than keys and may contain special characters.
_PASSWORDS = (
    re.compile(
        r"""(?ai)(?:pass(?:word|wd|phrase)|pwd|secret)["']?\x20*+[:=]\x20*+["']?([^\s"']{10,})"""
    ),
    re.compile(r"://[^\s:/@]*+:([^\s/@]{10,}+)@"),
)
# A reference to a password stored elsewhere: a template, variable, attribute or function call.
_REFERENCE = re.compile(r"[$%]?[{(<\[]|\$?[A-Za-z_.]++(?:[(\[]|[,;)]*+$)")
_COMPILED = {
    kind: (re.compile(pattern), length) for kind, (pattern, length) in PATTERNS.items()
}

_SENSITIVE_REACH, _CONTEXT_CHARS = 48, 2048

# zstandard skips entropy coding for inputs this short, so hex and base64 keys get the same novelty score.
_SLICE_CHARS = 48

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("novelty", pa.float64()),
        ]
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float | None = None


def scan_secrets(
    docs: DataFrame,
    min_novelty: float = 0.9,
    identifier_words: Sequence[str] = tuple(IDENTIFIER_WORDS),
) -> DataFrame:
    """Return the ``doc_id``, detected secret ``spans`` and ``redacted`` text for each input row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans from ``PATTERNS``
    cover the whole match. A ``novel`` span is a candidate key or password whose ``novelty`` (marginal
    compressed bytes per input byte) is at least ``min_novelty``.

    A candidate key has at least 16 characters and is not a plain word. It must start within 48 characters
    of the start of a sensitive keyword, be joined to such a string by a dot (as in a JWT), or follow a
    ``novel`` span with only punctuation and whitespace in between. Private key lines are candidates up to
    the END marker. A candidate password has at least 10 ASCII characters of any kind and appears in a
    password assignment or a URL.

    Spans of different kinds may overlap, and are ordered by start, then kind. Null or empty text has no
    spans. Each row is scanned independently.
    """
    dictionary = build_identifier_dictionary(identifier_words)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 2**22):
            texts = batch["text"].to_pylist()
            spans = [find_secrets(text, dictionary, min_novelty) for text in texts]
            redacted = pa.array(map(_redact, texts, spans), pa.string())
            with_spans = batch.drop_columns("text").append_column(
                "spans", pa.array(spans, _SPANS_TYPE)
            )
            yield with_spans.append_column("redacted", redacted)

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, novelty: double>>, redacted string"
    return docs.select(doc_id(), sanitize_text().alias("text")).mapInArrow(
        scan_batches, schema
    )


def redact_secrets(
    docs: DataFrame,
    min_novelty: float = 0.9,
    identifier_words: Sequence[str] = tuple(IDENTIFIER_WORDS),
) -> DataFrame:
    """Redact the secrets that ``scan_secrets`` detects, preserving all rows and columns.

    ``n_chars`` is recomputed, null text stays null, and no shuffle is needed.
    """
    dictionary = build_identifier_dictionary(identifier_words)

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        strings = (text.as_py() for text in texts)
        return pa.array(
            (
                _redact(text, find_secrets(text, dictionary, min_novelty))
                for text in strings
            ),
            pa.string(),
        )

    return with_text(
        docs, F.when(F.col("text").isNotNull(), redact_udf(sanitize_text()))
    )


def build_identifier_dictionary(words: Iterable[str]) -> bytes:
    """Build a compression dictionary with each word in snake_case, kebab-case, UPPER_CASE and CamelCase."""
    return "".join(
        f"_{word}_ -{word}- _{word.upper()}_ {word.capitalize()} " for word in words
    ).encode()


def find_secrets(text: str, dictionary: bytes, min_novelty: float) -> list[Span]:
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in _COMPILED.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    last_span_end, continuation_start = 0, -1
    for start, end, is_sensitive in _find_candidates(text):
        if not is_sensitive and start > continuation_start:
            continue
        context = text[max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS]
        if (
            end > last_span_end
            and (score := novelty(text[start:end], context, dictionary)) >= min_novelty
        ):
            spans.append(Span(NOVEL, start, end, score))
            last_span_end = end
            continuation_start = _SEPARATORS.match(text, end).end()
    return sorted(spans, key=lambda span: span.start)


def novelty(candidate: str, context: str, dictionary: bytes) -> float:
    """Return the candidate's marginal compressed bytes per input byte, given the dictionary and context.

    Occurrences of the candidate are removed from the context so that a repeated key is still detected.
    """
    dict_content = dictionary + context.replace(candidate, " ").encode()
    zstd_dict = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=17,
        hash_log=14,
        chain_log=14,
        search_log=6,
        min_match=4,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    # Add compressible padding so the block is never stored raw and its fixed overhead cancels out.
    padding = b" " * 32
    baseline = len(compress(padding + padding))
    data = candidate.encode()
    chunks = (
        data[start : start + _SLICE_CHARS]
        for start in range(0, len(data), _SLICE_CHARS)
    )
    return min(
        sum(len(compress(padding + chunk + padding)) - baseline for chunk in chunks)
        / len(data),
        1.0,
    )


def _find_candidates(text: str) -> list[tuple[int, int, bool]]:
    """Return ``(start, end, is_sensitive)`` for candidate keys and passwords, ordered by start, then longest first."""
    candidates, position = set(), 0
    for key in _KEY_BLOCK.finditer(text):
        lines = (
            line
            for line in _KEY_LINE.finditer(text, *key.span(1))
            if line[1] and line[1].strip("+/_-")
        )
        candidates.update(
            (*line.span(), len(line[1]) >= _MIN_KEY_CHARS) for line in lines
        )
        candidates.update(_find_key_candidates(text, position, key.start(1)))
        position = key.end()
    candidates.update(_find_key_candidates(text, position, len(text)))
    for pattern in _PASSWORDS:
        values = (
            match
            for match in pattern.finditer(text)
            if match[1].isascii() and not _REFERENCE.match(match[1])
        )
        candidates.update((*value.span(1), True) for value in values)
    return sorted(candidates, key=lambda span: (span[0], -span[1]))


def _find_key_candidates(
    text: str, start: int, end: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield candidate keys in a range with no private key body, flagging those that follow a sensitive keyword."""
    next_segment_start = -1
    for match in _CANDIDATE.finditer(text, start, end):
        if not _PLAIN_WORD.fullmatch(match[0]):
            keyword = _SENSITIVE.search(
                text, max(match.start() - _SENSITIVE_REACH, 0), match.end()
            )
            is_sensitive = match.start() == next_segment_start or bool(
                keyword and keyword.start() <= match.start()
            )
            if is_sensitive and text.startswith(".", match.end()):
                next_segment_start = match.end() + 1
            yield *match.span(), is_sensitive


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], "[SECRET]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])

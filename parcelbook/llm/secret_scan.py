"""Detect credentials in text: known formats by regex, unknown ones by how poorly they compress.

A candidate is a string in a sensitive context: after a name such as ``key`` or ``Authorization``, in
URL credentials, or in a private key block. Zstandard is primed with a dictionary of identifier words and
the text around the candidate. Identifiers and placeholders then compress to a few back-references, while
a random string takes as many bytes as it does without the dictionary, and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelbook.llm.columns import sanitize_text, with_struct_fields
from parcelbook.llm.spans import replace_spans
from parcelbook.llm.workers import make_batch_udf

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# Known secret formats: a regex and the minimum length of its last group (or of the match, if it has no groups).
SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
NOVEL_KIND = "novel"

# Matches a sensitive name in lowercased text. The value is in a lookahead because it may contain the next name.
_SECRET_NAME_PATTERN = re.compile(
    r"(?:pass|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie|salt)(?P<rest>[a-z0-9_-]*+)"
    r"""(?=["'`\] \t]*+(?:is(?=[ \t:"'`])[ \t]*+:?|=>|:=|[:=,(>])?[ \t]*+["'`]?(?:(?:bearer|basic)[ \t]++)?"""
    r"(?P<value>[a-z0-9+/_~!@#$%^*-])|)"
)
_SECRET_VALUE_PATTERN = re.compile(r"[a-z0-9+/_.=~!@#$%^*-]*[a-z0-9+/_=~!@#$%^*-]")

# A name whose suffix is longer than this may itself be a token, with a prefix such as ``secret_``.
_LONG_NAME_LENGTH = 32

# Match URL credentials and private key blocks in lowercased text. The group captures the candidate.
_ENCLOSED_SECRET_PATTERNS = [
    re.compile(r"://[^\s:/@]*+:([^\s/@]+)@"),
    re.compile(r"private key-----\s++([a-z0-9+/=][a-z0-9+/=\s]*[a-z0-9+/=])"),
]

# Matches an assignment, opening quote or HTTP auth scheme, which marks what follows as a value rather than prose.
_VALUE_DELIMITER_PATTERN = re.compile(r"""[:=>]|(?:["'`]|(?:bearer|basic)[ \t]++)\Z""")

# A digit next to a letter, or uppercase after lowercase, distinguishes a generated value from a word.
# The group captures the last such pair.
_MIXED_CHARS_PATTERN = re.compile(r".*([A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z])")

# A suffix compresses to no more bytes than the whole string, up to this margin for Zstandard's tables.
_TABLE_BYTES = 128

# Words commonly used in identifiers and placeholders.
IDENTIFIER_WORDS = tuple("""
    0123456789 abcdefghijklmnopqrstuvwxyz access account admin application authentication authorization base64
    bearer cache certificate change changeme client config configuration connection context cookie create
    credentials current database decode default development dummy encode encryption environ environment example
    factory field file from generate getenv handler hash header here identifier insert instance load local login
    manager message name object options parameters password placeholder primary private production properties
    provider public random redacted refresh replace request response sample secret security server service session
    settings sha256 signature storage store string system test token update user username value variable your
    """.split())

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class NoveltyRule:
    """Thresholds for classifying a candidate as incompressible.

    A candidate's marginal bytes are the bytes it adds to a dictionary-primed stream. They must reach
    ``min_bytes``, and ``min_bytes_per_character`` to exclude repetitive strings. Its novelty, the ratio of
    marginal bytes with and without the dictionary, must reach ``min_novelty``. The dictionary includes
    ``context`` characters from each side of the candidate.

    These thresholds are sufficient for a value that is quoted, assigned, after ``Bearer`` or ``Basic``, in URL
    credentials or in a key block. A rare word compresses no better than random letters, so a bare word in prose
    ("the key is ...") must also have a digit next to a letter, or an uppercase letter after a lowercase one.
    """

    identifiers: Sequence[str] = IDENTIFIER_WORDS
    context: int = 1024
    min_bytes: int = 12
    min_bytes_per_character: float = 0.45
    min_novelty: float = 0.95

    @cached_property
    def _dictionary(self) -> str:
        return "".join(
            "_".join(map(case_fn, self.identifiers))
            for case_fn in (str.upper, str.capitalize, str)
        )

    def novel_spans(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and novelty of each incompressible candidate not contained in an earlier one."""
        last_reported_end, max_bytes_by_end = 0, {}
        for start, end in sorted(set(_iter_candidate_spans(text))):
            threshold = max(
                self.min_bytes, self.min_bytes_per_character * (end - start)
            )
            # Names inside a value produce suffixes of it. For a repetitive value, skip those that cannot reach the threshold.
            if (
                end - start < self.min_bytes
                or end <= last_reported_end
                or threshold > max_bytes_by_end.get(end, threshold)
            ):
                continue
            candidate = text[start:end]
            # Mask other occurrences so that a repeated secret is not compressed against itself.
            window_size = self.context + len(candidate)
            before = text[max(start - window_size, 0) : start].replace(
                candidate, " " * len(candidate)
            )[-self.context :]
            after = text[end : end + window_size].replace(
                candidate, " " * len(candidate)
            )[: self.context]
            primed_bytes = _marginal_bytes(candidate, self._dictionary + after + before)
            unprimed_bytes = _marginal_bytes(candidate, "")
            max_bytes_by_end[end] = unprimed_bytes + _TABLE_BYTES
            if (
                primed_bytes >= threshold
                and (novelty := primed_bytes / unprimed_bytes) >= self.min_novelty
            ):
                last_reported_end = end
                yield start, end, novelty


def find_secrets(
    docs: DataFrame, rule: NoveltyRule = NoveltyRule(), text_column: str = "text"
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``novelty`` of each finding, ordered by start and kind.

    Offsets are in code points, and the end is exclusive. Each known pattern reports the full span of its
    leftmost non-overlapping matches, with a null novelty; findings of different kinds may overlap. Null or
    empty text has no findings.
    """

    def scan_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secret_spans(text, rule) for text in texts.to_pylist()], _SPANS_TYPE
        )

    return_type = "array<struct<kind: string, start: int, end: int, novelty: double>>"
    secrets = make_batch_udf(docs.sparkSession, scan_secrets, return_type)(
        sanitize_text(text_column)
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def redact_secrets(
    docs: DataFrame,
    rule: NoveltyRule = NoveltyRule(),
    replacement: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Run ``find_secrets`` and replace each finding with ``replacement``. Overlaps are merged; null text stays null."""
    redacted = replace_spans(docs.sparkSession, text_column, "secrets", replacement)
    return find_secrets(docs, rule, text_column).withColumn(text_column, redacted)


def find_secret_spans(
    text: str, rule: NoveltyRule
) -> list[tuple[str, int, int, float | None]]:
    spans = [
        (kind, *match.span(), None)
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    spans += [(NOVEL_KIND, *span) for span in sorted(rule.novel_spans(text))]
    return sorted(spans, key=lambda span: span[1])


def _iter_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    lowercased = text.encode().lower().decode()
    end, mixed_match = 0, None
    for name_match in _SECRET_NAME_PATTERN.finditer(lowercased):
        starts = (
            [name_match.start("rest")]
            if len(name_match["rest"]) > _LONG_NAME_LENGTH
            else []
        )
        if name_match["value"]:
            starts.append(name_match.start("value"))
        for start in starts:
            # Nested values end where the enclosing value does, so each value is scanned only once.
            if start >= end:
                end = _SECRET_VALUE_PATTERN.match(lowercased, start).end()
                mixed_match = _MIXED_CHARS_PATTERN.match(text, start, end)
            if _VALUE_DELIMITER_PATTERN.search(
                lowercased, name_match.start(), start
            ) or (mixed_match and mixed_match.start(1) >= start):
                yield start, end
    yield from (
        match.span(1)
        for pattern in _ENCLOSED_SECRET_PATTERNS
        for match in pattern.finditer(lowercased)
    )


def _marginal_bytes(candidate: str, dictionary_text: str) -> int:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Optimal parsing finds matches as short as three bytes, and small tables keep dictionary loading cheap.
    params = zstandard.ZstdCompressionParameters.from_level(
        19,
        source_size=len(candidate),
        dict_size=len(dictionary),
        write_content_size=False,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    # Padding absorbs the fixed block overhead and keeps the candidate out of the final bytes, which are never matched.
    padding = bytes(32)
    return len(compressor.compress(candidate.encode() + padding)) - len(
        compressor.compress(padding)
    )

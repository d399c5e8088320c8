"""Secret detection in three stages: an Aho-Corasick keyword prefilter, a regex anchored at each hit, and a checksum.

The automaton runs on a normalised copy of the text that is lowercased and has every hex digit mapped to ``0``. A run
of digits can therefore serve as a keyword too, so no regex ever needs an unanchored search.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm import checksums
from cartcast.llm.hashing import iter_text_bytes
from cartcast.llm.rows import stash_columns, restore_columns


@dataclass(frozen=True)
class SecretDetector:
    """Detection rule for one ``kind`` of secret. Every match of ``pattern`` must start with one of the ``keywords``.

    The secret is the first capture group, or the full match if there is no group. It is reported if it has at least
    ``least_length`` characters and passes ``checksum``. With ``whole_match``, the reported span covers the full match,
    including context such as the name of the variable being assigned.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    least_length: int = 1
    checksum: Callable[[str], bool] | None = None
    whole_match: bool = False


# Secrets detected by context or format alone: assigned values, access key IDs and hex strings.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=12,
    ),
    SecretDetector("access", ("AKIA",), r"AKIA[A-Z0-9]+", least_length=18),
    SecretDetector("hex", ("0" * 16,), r"[0-9a-f]+", least_length=16),
)

# Secrets with a published format that includes a checksum.
VALIDATED_DETECTORS = (
    SecretDetector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksum=checksums.crc_token,
    ),
    SecretDetector(
        "npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", checksum=checksums.crc_token
    ),
    SecretDetector(
        "wallet",
        ("xprv",),
        r"\bxprv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksum=checksums.base58_check,
    ),
    SecretDetector(
        "iban",
        ("iban",),
        r"\b(?i:iban)[ :=]+([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        checksum=checksums.iban,
    ),
    SecretDetector(
        "card",
        ("0" * 15, "0000 0000 0000", "0000-0000-0000"),
        r"\b(?:[2-6]\d{14,15}|[2-6]\d{3}(?: \d{4}){3}|[2-6]\d{3}(?:-\d{4}){3})\b",
        checksum=checksums.luhn,
    ),
)

_NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = BASE_DETECTORS + VALIDATED_DETECTORS,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)``, and ``redacted``, the text with secrets masked by ``*``.

    Offsets are zero-based, end-exclusive and in code points. The array is sorted by start, then by detector. Each
    detector's matches are leftmost and non-overlapping, and a match that fails validation still consumes its text.
    Matches from different detectors may overlap. Null text has no secrets and stays null. Rows are scanned
    independently.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(detectors)
        for texts in batches:
            yield pa.array(
                [
                    scanner.scan(text.decode(errors="replace"))
                    for text in iter_text_bytes(texts)
                ],
                spans_type,
            )

    @F.arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    text = F.col("text").cast("string")
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for every reference to its result.
    scanned_df = stash_columns(docs, text=text, secrets=scan.asNondeterministic()(text))
    redacted = redact(F.when(F.size("secrets") > 0, text), "secrets")
    return restore_columns(
        scanned_df, docs, "secrets", redacted=F.coalesce(redacted, text)
    )


class _Scanner:
    def __init__(self, detectors: Sequence[SecretDetector]):
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        detectors_by_keyword = defaultdict(set)
        for idx, detector in enumerate(detectors):
            for keyword in detector.keywords:
                detectors_by_keyword[_normalise_text(keyword)].add(idx)
        self._automaton = ahocorasick.Automaton()
        for keyword, detector_indices in detectors_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), detector_indices))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        findings = []
        next_offsets = [0] * len(self._detectors)
        for last_pos, (keyword_length, detector_indices) in self._automaton.iter(
            _normalise_text(text)
        ):
            start = last_pos + 1 - keyword_length
            for idx in detector_indices:
                if start >= next_offsets[idx] and (
                    match := self._patterns[idx].match(text, start)
                ):
                    next_offsets[idx], detector, group = (
                        match.end(),
                        self._detectors[idx],
                        min(match.re.groups, 1),
                    )
                    secret = match[group]
                    if len(secret) >= detector.least_length and (
                        not detector.checksum or detector.checksum(secret)
                    ):
                        span_group = 0 if detector.whole_match else group
                        findings.append(
                            (match.start(span_group), idx, match.end(span_group))
                        )
        return [
            (self._detectors[idx].kind, start, end)
            for start, idx, end in sorted(findings)
        ]


def _normalise_text(text: str) -> str:
    """Normalise text for keyword matching, emitting one ASCII character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


def _redact(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    characters = list(text)
    for span in spans:
        characters[span["start"] : span["end"]] = "*" * (span["end"] - span["start"])
    return "".join(characters)

"""Tests for secret scanning against a plain regex baseline. All credentials and numbers are fake test data."""

import hashlib
import random
import re
import zlib

from cartcast.llm.checksums import BASE58_ALPHABET, BASE62_ALPHABET
from cartcast.llm.secret_scan import BASE_DETECTORS, find_secrets
from cartcast.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    with_conflicting_columns,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_secret_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_base(number: int, alphabet: str, length: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(length))
    )


def test_base_detectors_match_full_text_regex_search(spark):
    rng = random.Random(15)
    fragments = [
        "password",
        "PassWd",
        "secre",
        "token",
        "API_KEY",
        "apikey",
        "toKen",
        "ſecret",
        "AKIA",
        "akia",
        "=",
        "=",
    ]
    fragments += [
        ":",
        " ",
        '"',
        "'",
        "\n",
        "0123abcd",
        "deadbeef",
        "ABCDEF12",
        "XYZ0000",
        "f",
        "İ",
        "𝒳",
        "-",
        "token=",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    result = find_secrets(documents(spark, enumerate(texts)), BASE_DETECTORS).collect()
    assert len(result) == 3000 and all(
        row.secrets == find_secret_spans(row.text) for row in result
    )
    assert {span.kind for row in result for span in row.secrets} == set(SECRET_PATTERNS)


def test_detects_only_secrets_with_valid_checksums(spark):
    token_body = "MadeUpForThisTest".ljust(30, "x")
    wallet_key = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(wallet_key).digest()).digest()[:4]
    valid_secrets = [
        (
            "github",
            "ghp_"
            + token_body
            + encode_in_base(zlib.crc32(token_body.encode()), BASE62_ALPHABET, 6),
        ),
        (
            "npm",
            "npm_"
            + token_body
            + encode_in_base(zlib.crc32(token_body.encode()), BASE62_ALPHABET, 6),
        ),
        (
            "wallet",
            encode_in_base(int.from_bytes(wallet_key + checksum), BASE58_ALPHABET, 111),
        ),
        (
            "iban",
            f"XX{98 - int('123456789012345678333300') % 97:02} 1234 5678 9012 3456 78",
        ),
        ("card", "4000 0000 0000 0002"),
        ("card", "300000000000007"),
    ]
    invalid_secrets = [
        secret[:-1] + ("4" if secret[-1] == "3" else "3") for _, secret in valid_secrets
    ]
    texts = [
        f"é IBAN: {secret}, ok"
        for secret in [*(secret for _, secret in valid_secrets), *invalid_secrets]
    ]
    result = sorted(find_secrets(documents(spark, enumerate(texts))).collect())
    assert [row.secrets for row in result] == [
        [(kind, 8, 8 + len(secret))] for kind, secret in valid_secrets
    ] + [[]] * 6
    assert [row.redacted for row in result] == [
        f"é IBAN: {'*' * len(secret)}, ok" for _, secret in valid_secrets
    ] + texts[6:]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "a" * 500_000),
        (3, "é 0123456789abcdef " * 30_000),
    ]
    result = find_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets")
    ).collect()
    assert (
        len(result) == 5
        and conflicting_columns_preserved(result)
        and all(row.secrets == find_secret_spans(row.text) for row in result)
    )
    assert {row.redacted for row in result} == {
        None,
        "",
        "*" * 500_000,
        f"é {'*' * 16} " * 30_000,
    }
    assert find_secrets(documents(spark, [])).collect() == []

"""Tests for secret detection and redaction. All credentials used here are fake."""

import random
import string

import pytest

from mediaperf.llm.secret_scan import (
    IDENTIFIER_WORDS,
    find_secrets,
    build_identifier_dictionary,
    scan_secrets,
)
from tests.compare import collect_sorted_tuples
from tests.llm.samples import documents, prose

DICTIONARY = build_identifier_dictionary(IDENTIFIER_WORDS)


def detect_secrets(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text, DICTIONARY, 0.9)
    ]


def make_random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize(
    "text, expected",
    [
        ('é😀 "PassWord" : "hunter22" x', [("assign", 'PassWord" : "hunter22')]),
        ("token=short, apikey=1234567", []),
        ("secret=token= abcdefghij", []),
        ("paſſword=abcdefghij", []),
        ("AKIAABCDEFGH123 AKIAABCDEFGH1234", [("access", "AKIAABCDEFGH1234")]),
        (f"{'a' * 31} x{'0' * 33}g", [("hex", "0" * 33)]),
        (f"token={'0' * 32}", [("assign", f"token={'0' * 32}"), ("hex", "0" * 32)]),
    ],
)
def test_fixed_patterns(text, expected):
    assert detect_secrets(text) == expected


def test_random_keys_are_flagged_as_novel_only_in_sensitive_contexts():
    templates = [
        "Authorization: Bearer {}",
        "signingKey({})",
        "the passphrase is {0} (again: {0})",
        "pwd\t{}",
    ]
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.hexdigits[:16],
        string.ascii_uppercase + "234567",
    ]
    keys = [
        make_random_string(seed, 20 + seed % 120, alphabets[seed % 3])
        for seed in range(300)
    ]
    assert sum(
        ("novel", key) in detect_secrets(templates[n % 4].format(key))
        for n, key in enumerate(keys)
    ) >= 0.98 * len(keys)
    assert not any(
        ("novel", key) in detect_secrets(f"the image with checksum {key}")
        for key in keys
    )


@pytest.mark.parametrize(
    "text",
    [
        "Bearer YOUR_ACCESS_TOKEN_HERE",
        "key: defaultAuthenticationProviderFactory",
        "secret is xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx",
        "def quuxFrobnicateZorblaxV1(): pass\nauth(quuxFrobnicateZorblaxV2)",
        "the key Donaudampfschifffahrt",
    ],
)
def test_ignores_identifiers_placeholders_and_prose(text):
    assert detect_secrets(text) == []


def test_detects_full_passwords_with_special_characters():
    templates = [
        '{{"password":"{}","user":"ann"}}',
        "DB_PWD={}\n",
        "postgres://ann:{}@db.example/shop",
    ]
    alphabet = string.ascii_letters + string.digits + "!#$%&*?^~"
    for seed in range(300):
        password = f"{make_random_string(seed, 4 + seed % 20, alphabet)}7!{make_random_string(-seed, 4, alphabet[::-1])}"
        assert [
            text
            for kind, text in detect_secrets(templates[seed % 3].format(password))
            if kind == "novel"
        ] == [password]


@pytest.mark.parametrize(
    "text",
    [
        "password: ${VAULT_XQZ_7}",
        "pwd = os.environ['SHOP_PWD']",
        "connect(pwd=self.vault.login)",
        "pwd=************",
        "redis://ann:$SHOP_LOGIN@cache.example",
        "mysql://ann:your_password_123@db.example",
        "https://shop.example:8080/ab3Xk9Qw7Lp@2x.png",
        "pwd=" * 50_000,
    ],
    ids=lambda text: text[:30],
)
def test_password_references_and_placeholders_are_not_flagged_as_novel(text):
    assert "novel" not in dict(detect_secrets(text))


def test_detects_keys_by_prefix_or_pem_block():
    lines = [make_random_string(seed, 64) for seed in range(4)]
    pem_block = "\n".join(
        ["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"]
    )
    assert detect_secrets(pem_block) == [("novel", line) for line in lines]
    assert detect_secrets(f"use ghp_{lines[0]}") == [("novel", f"ghp_{lines[0]}")]


@pytest.mark.parametrize(
    "line_break", ["\n", "\\n", "\\r\\n", "\\\\n", '\\n" +\n  "', "\n# "]
)
@pytest.mark.parametrize(
    "headers",
    [[], ["Proc-Type: 4,ENCRYPTED", f"DEK-Info: DES-EDE3-CBC,{'0' * 16}", ""]],
)
def test_detects_every_line_of_private_key(line_break, headers):
    lines = [
        *(make_random_string(seed, 64) for seed in range(6)),
        f"{make_random_string(6, 6)}==",
    ]
    pem_block = [
        "-----BEGIN RSA PRIVATE KEY-----",
        *headers,
        *lines,
        "-----END RSA PRIVATE KEY-----",
    ]
    text = f"{line_break.join(pem_block)} {prose(1, 20)} checksum {make_random_string(7, 40)}"
    assert detect_secrets(text) == [("novel", line) for line in lines]


def test_detects_truncated_private_key_with_escaped_slashes():
    lines = [
        f"{make_random_string(seed, 9)}\\/{make_random_string(10 + seed, 54)}"
        for seed in range(4)
    ]
    pem_block = "\\n".join(
        ["-----BEGIN PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED", *lines]
    )
    assert detect_secrets(
        f'"{pem_block}", "checksum": "{make_random_string(7, 40)}"'
    ) == [("novel", line) for line in lines]


@pytest.mark.parametrize(
    "payload", [make_random_string(2, 200), "AbCd" * 50], ids=["novel", "repetitive"]
)
def test_detects_jwt_signature_after_long_payload(payload):
    signature = make_random_string(3, 43)
    assert ("novel", signature) in detect_secrets(
        f"eyJ{make_random_string(1, 33)}.eyJ{payload}.{signature}"
    )


def test_detects_line_wrapped_key_and_excludes_trailing_text():
    lines = [make_random_string(seed, 64) for seed in range(4)]
    text = "\n  ".join(
        ["signing key:", *lines, f"checksum {make_random_string(7, 40)}"]
    )
    assert detect_secrets(text) == [("novel", line) for line in lines]


def test_scans_and_redacts_every_row_without_truncation(spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} token={make_random_string(1, 40, 'abcdef0123456789')} end"),
    ]
    docs = documents(spark, [*rows, *[(None, "passwd=12345678")] * 2])
    expected = [
        (None, "[SECRET]"),
        (None, "[SECRET]"),
        (1, ""),
        (2, ""),
        (3, f"{long_text} [SECRET] end"),
    ]
    assert collect_sorted_tuples(scan_secrets(docs), "doc_id", "redacted") == expected
    assert scan_secrets(docs.limit(0)).collect() == []

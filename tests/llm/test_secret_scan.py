"""Test secret scanning against reference regular expressions. All credentials are fake."""

import hashlib
import random
import re
import string
import uuid

import pytest

from reelscope.llm.queries import secret_findings
from reelscope.llm.secret_scan import SecretScanner, generate_labelled_samples
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def find_reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, kind in sorted(spans, key=lambda s: s[0])
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        generate_labelled_samples(
            documents(spark, (generate_text(n, 300) for n in range(40)))
        )
    )


def test_report_matches_reference_rule_spans(spark, tmp_path):
    rng = random.Random(4)
    parts = [
        "TOKEN",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😂",
        "AKIA",
        "A1B2C3D4",
    ]
    parts += ["0123456789ab", "abc", "token=", "\n"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=30)) for _ in range(400))]
    texts.append(generate_text(0, 200_000) + " é password = hunter22")
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    findings = rows(secret_findings(spark, str(tmp_path)))
    assert all(map(any, zip(*(row[1:4] for row in findings))))
    for text, (_, *counts, digest, spans) in zip(texts, findings, strict=True):
        expected = find_reference_spans(text)
        assert counts == [
            sum(s.startswith(kind) for s in expected) for kind, *_ in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            s for s in spans.split(",") if s and not s.startswith("random")
        ] == expected


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f'😂 token = "{"ab12" * 6}"', "my_PassWd:hunter2 secret=short"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [b"assign:2:35,hex:11:35", b"assign:3:17"]
    digests = column(secret_findings(spark, str(tmp_path)), "base_sha256")
    assert digests == [hashlib.sha256(spans).hexdigest() for spans in expected]


def test_with_names_extends_assignment_span_without_adding_spans(spark, scanner):
    key = "q7Zp2XvK9mWt4RbY8nLc3JdH"
    docs = documents(spark, [key, f"api_key={key}"])
    standalone_spans = [{"kind": "random", "start": 0, "end": 24}]
    for scanned, start in (scanner.scan(docs), 8), (
        scanner.scan(docs, with_names=True),
        0,
    ):
        assignment_spans = [{"kind": "assign", "start": start, "end": 32}]
        assert column(scanned, "secrets") == [standalone_spans, assignment_spans]


def test_models_distinguish_unseen_keys_from_identifiers(spark, scanner):
    rng = random.Random(9)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.printable[:36],
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        "getCustomerAccountBalance",
        "DEFAULT_CONNECTION_TIMEOUT",
        "internationalization",
        "AbstractSingletonProxyFactoryBean",
        "usr/local/lib/python3/site-packages",
        "quarterly_report_2024-03-31",
        "4111111111111111",
    ]
    findings = column(
        scanner.scan(documents(spark, (f"é {s}." for s in identifiers + keys))),
        "secrets",
    )
    assert not any(findings[: len(identifiers)])
    assert findings.count([{"kind": "random", "start": 2, "end": 34}]) >= 0.97 * len(
        keys
    )


def test_models_detect_alphabetic_keys_and_uuids(spark, scanner):
    rng = random.Random(2)
    keys = ["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(200)]
    keys += [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(200)]
    detected = list(map(bool, column(scanner.scan(documents(spark, keys)), "secrets")))
    assert min(sum(detected[:200]), sum(detected[200:])) >= 0.88 * 200


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, scanner):
    texts = [*EDGE_CASE_TEXTS, f"é token='{'ab12' * 8}.x' and AKIA{'Q7' * 8}!"]
    docs = add_conflicting_columns(
        documents(spark, texts), "_masked", "_result", "secrets"
    )
    redacted = scanner.redact(docs, mask="*")
    assert column(redacted, "text") == [*EDGE_CASE_TEXTS, "é token='*' and *!"]
    assert rows(redacted.drop("text")) == rows(docs.drop("text"))

"""Fuzz-test line classification against a strict JSON parser, using corrupted synthetic lines."""

import json
import random

from reelscope.collection.lines import classify_lines
from reelscope.operators.small import create_small_frame
from reelscope.sources.schemas import TABLES
from tests.compare import rows

VALID_LINES = [
    '{"fetch_no":12,"query":"é\\u00e9😂","items":[{"id":{"videoId":"美"}},null,[]],"x":{"y":1.5}}',
    '{ "items": null, "error": "403", "\\u0066etch_no": -9223372036854775808 }',
    '{"fetch_no":1,"x":1,"x":2,"items":[{"a":1,"a":2}],"error":null}',
]
MUTATION_FRAGMENTS = [
    *"{}[]\",:'\\ \t\n\x00\xa00-.e9",
    "NaN",
    "null",
    "true",
    "//",
    "/**/",
    "{}",
    "",
]


def get_expected_parse_result(body):
    def reject_constant(constant):
        raise ValueError(constant)

    if not body.strip(" \t\r\n"):
        return "blank", None, None
    try:
        record = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None, None
    fetch_no = record.get("fetch_no")
    items = record.get("items")
    is_long = type(fetch_no) is int and -(2**63) <= fetch_no < 2**63
    if not is_long or not isinstance(items, list | None):
        return "invalid", None, None
    return "ok" if record.get("error") is None else "failed", fetch_no, len(items or [])


def test_corrupted_line_status_matches_strict_parser(spark):
    rng = random.Random(8)

    def corrupt(line):
        pos = rng.randrange(len(line) + 1)
        return (
            line[:pos]
            + rng.choice(MUTATION_FRAGMENTS)
            + line[pos + rng.choice([0, 0, 1, 3, 999]) :]
        )

    bodies = [*VALID_LINES, *(corrupt(rng.choice(VALID_LINES)) for _ in range(20_000))]
    records = [(line_no, "search", body) for line_no, body in enumerate(bodies)]
    classified_df = classify_lines(
        create_small_frame(spark, records, TABLES["landed_lines"])
    )
    actual = rows(classified_df, "body", "status", "fetch_no", "item_count")
    assert len(actual) == len(bodies)
    assert [row for row in actual if row[1:] != get_expected_parse_result(row[0])] == []

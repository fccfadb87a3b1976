"""Edge-case tests for column expressions."""

import random
import string
from datetime import datetime

import pytest
from pyspark.sql.functions import col, unix_micros

from reelscope.functions import engagement, text, times
from reelscope.operators.small import create_small_frame


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_small_frame(spark, zip(values), f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply


def test_titles_split_into_tags_text_and_terms(evaluate):
    cases = {
        "Plain title": (["no_tag"], "plain title", ["plain", "title"]),
        "Wow! #Shorts #shorts #shorts": (
            ["Shorts", "shorts", "shorts"],
            "wow",
            ["wow"],
        ),
        "Don't #a_1 stop": (["a_1"], "dont  stop", ["dont", "stop"]),
        "Crème #café#美食": (["café", "美食"], "crème", ["crème"]),
        "It&#39;s ok": (["39"], "its ok", ["its", "ok"]),
        "\t C# rocks \u3000\n": (["no_tag"], "c rocks", ["rocks"]),
        "#go\ufe0f": (["go"], "", []),
        "#cafe\u0301s ##x": (["cafe", "x"], "s", []),
        "": (["no_tag"], "", []),
        None: (None, None, None),
    }
    results = [
        evaluate(fn, cases) for fn in (text.title_tags, text.clean_title, text.terms)
    ]
    assert list(zip(*results)) == list(cases.values())
    assert evaluate(text.tag_count, ["none", "#a #a", None]) == [1, 2, None]


def test_comment_tokens_match_reference_tokenizer(evaluate):
    rng = random.Random(1)
    comments = [
        "".join(rng.choices("aB1é😂!:)'-  \u00a0\n", k=12)) for _ in range(5000)
    ]

    def tokenize(comment):
        pairs = [(token, token.strip(string.punctuation)) for token in comment.split()]
        return [
            stripped if len(stripped) > 1 else token
            for token, stripped in pairs
            if len(token) > 1
        ]

    assert evaluate(text.comment_tokens, comments) == list(map(tokenize, comments))


def test_handles_long_punctuation_and_whitespace_sequences(evaluate):
    punctuation, spaces = "!" * 300_000, " " * 300_000
    assert evaluate(
        text.comment_tokens, [f"{punctuation}a{punctuation} ok{punctuation}"]
    ) == [[f"{punctuation}a{punctuation}", "ok"]]
    assert evaluate(text.clean_title, [f"a{spaces}b{spaces}"]) == [f"a{spaces}b"]


def test_parses_only_complete_valid_timestamps(evaluate):
    def parse_to_micros(column):
        return unix_micros(times.parse_publish_time(column))

    valid = [
        "2024-02-29T23:59:59Z",
        "2024-01-01T02:30:00+05:30",
        "2024-01-01T00:00:00.250Z",
    ]
    timestamps = [
        datetime.fromisoformat(value.replace("Z", "+00:00")) for value in valid
    ]
    assert evaluate(parse_to_micros, valid) == [
        int(ts.timestamp() * 1e6) for ts in timestamps
    ]
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01",
        "2024-01-01T24:00:00Z",
        "now",
        "",
        None,
    ]
    assert evaluate(parse_to_micros, invalid) == [None] * len(invalid)


def test_time_period_bounds_are_inclusive(evaluate):
    periods = evaluate(times.time_period, [0, 6, 7, 12, 13, 18, 19, 23, None], "int")
    assert periods == ["凌晨"] * 2 + ["早上"] * 2 + ["中午"] * 2 + ["晚上"] * 3


def test_medium_duration_segment_bounds_are_inclusive(evaluate):
    segments = evaluate(
        engagement.duration_segment, [0.0, 0.0099, 0.01, 0.05, 0.0501], "double"
    )
    assert segments == ["短时长", "短时长", "中时长", "中时长", "长时长"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_counter_returns_integer_or_null(evaluate, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = {None: 0, " 58 ": 58, "+5": 5, "-1": -1, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(["", "17.5", "1.2K", "1e3", "4\n", str(2**63)])
    assert evaluate(engagement.parse_counter, cases) == list(cases.values())

"""Small edge-case datasets for the tests. All text is synthetic.

The data is skewed: one video, channel, tag and page each account for about a third of their
table. Values come from short lists so that ties, duplicates and boundary cases are common.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelscope.sources.schemas import TABLES
from reelscope.sources.tables import table_path

START = datetime(2025, 3, 1, 23, 30, tzinfo=timezone.utc)

LEXICON = [
    ("good", 2.0),
    ("great", 3.0),
    ("nice", 1.5),
    ("kind", 1.7),
    ("super", 1.8),
    ("bad", -2.5),
    ("meh", -0.2),
    ("nope", -1.4),
    ("can't", -0.5),
    (":)", 2.0),
    ("été", 1.0),
]
MODIFIERS = [
    ("very", "booster", 0.293),
    ("so", "booster", 0.293),
    ("super", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negator", 0.0),
    ("never", "negator", 0.0),
    ("nope", "negator", 0.0),
    ("bad the salon", "idiom", 2.5),
    ("yeah right", "idiom", -2.0),
]
WORD_LISTS = {
    "sentiment_lexicon": LEXICON,
    "sentiment_modifiers": MODIFIERS,
    "stop_words": [("the",), ("and",), ("dont",)],
}

_COMMENT_WORDS = (
    "good GOOD Great! (bad) BAD meh nope super SUPER very VERY barely not NOT isn't can't but BUT, "
    "butter :) :)! a I ! ?? ??? !!!!! 😂 😂😂 ÉTÉ été... 10/10 <br> | \"nice\" the x. .x 'n't'"
).split()
_TITLE_WORDS = (
    'cat Cat dog the and Don\'t NA null 0042 x crème cre\u0300me 美食 "quoted" a,b back\\slash '
    "It&#39;s C# 😂 #num #NUM #flags #Shorts #shorts #SHORTS #shorts__2 #no_tag #a#b #go\ufe0f #café"
).split()
_SPACES = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\r", "\u00a0", "\u3000"]
_TIMESTAMPS = [
    "2024-01-31T23:30:00-08:00",
    "2024-02-01T02:30:00+05:30",
    "2024-02-29T06:59:59.999Z",
    "2024-03-10T07:00:00Z",
    "2024-05-01T12:59:59.123456789Z",
    "2024-05-01T13:00:00Z",
    "2024-12-31T19:00:00Z",
    "2025-01-01T18:00:00Z",
    "2023-02-29T10:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T10:00:60Z",
    "2024-01-01T10:00:00",
    "2024-01-01 10:00:00Z",
    "2024-01-01T10:00:00Z\n",
    "",
    None,
]
_COUNTS = [
    "0",
    "7",
    "120",
    "3000000000",
    " 58 ",
    "+5",
    "-1",
    "007",
    str(2**63 - 1),
    None,
]
_WHITESPACE = ["", "17.5", "1.2K", "\t4", "4\n", "١٢", str(2**63)]


def write_data_folder(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each table to ``data_dir`` as three Parquet files. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(records[part::3], to_arrow_schema(schema))
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(data_dir)


def hit(video_id: str | None, title: str | None = "a title") -> dict:
    """Build a search page item."""
    return {"id": {"videoId": video_id}, "snippet": {"title": title}}


def statistics(
    views: str | None, likes: str | None = "1", comments: str | None = "1"
) -> dict:
    """Build a statistics response item."""
    return {
        "statistics": {"viewCount": views, "likeCount": likes, "commentCount": comments}
    }


def thread(text: str | None) -> dict:
    """Build a comment page item."""
    return {"snippet": {"topLevelComment": {"snippet": {"textDisplay": text}}}}


class _RandomDataGenerator(random.Random):
    def video(self) -> str:
        return (
            "-hot"
            if self.random() < 1 / 3
            else self.choice("vV") + str(self.randrange(90))
        )

    def instant(self) -> datetime:
        seconds = 300 * self.randrange(12) + self.choice([0, 0, 0, 1, 0.000001, 299.5])
        return START + timedelta(days=self.choice([0, 0, 0, 2]), seconds=seconds)

    def text(self, words: Sequence[str]) -> str | None:
        count = self.choice([None, 0, 1, 2, 3, 4, 5, 6, 7, 9, 12, 30])
        if count is None:
            return None
        return "".join(self.choice(words) + self.choice(_SPACES) for _ in range(count))

    def title(self) -> str | None:
        title = self.text(_TITLE_WORDS)
        tag_id = self.randrange(150)
        return title and title + self.choice(
            ["", f"#t{tag_id} #t{tag_id + 1} word{tag_id % 20}"]
        )

    def channel(self) -> str | None:
        return self.choice(
            ["Big", "Big", "Big", "big", "Big ", "", None, f"c{self.randrange(9)}"]
        )

    def items(self, make_item, sizes: Sequence[int | None]) -> list | None:
        size = self.choice(sizes)
        if size is None:
            return None
        return [
            make_item() if self.random() < 0.93 else self.choice([None, {}])
            for _ in range(size)
        ]

    def hit(self) -> dict:
        text_fields = (self.title(), self.channel(), self.choice(_TIMESTAMPS))
        snippet = dict(zip(["title", "channelTitle", "publishedAt"], text_fields))
        return {
            "id": {"videoId": self.video()},
            "snippet": self.choice([snippet] * 9 + [None]),
        }

    def statistics(self) -> dict:
        return statistics(*(self.choice(_COUNTS * 4 + _WHITESPACE) for _ in range(3)))

    def pages(self, count: int, make_body) -> list[tuple]:
        fetch_numbers = self.sample(range(10**12, 10**12 + 10**6), count)
        pages = [(fetch_no, self.instant(), *make_body()) for fetch_no in fetch_numbers]
        pages += self.sample(pages, count // 10) + [pages[0]] * (count // 2)
        self.shuffle(pages)
        return pages

    def stored_video(self, row_id: int) -> tuple:
        views = self.choice(
            [None, 0, 100, 100, 100, 3 * 10**9, *self.sample(range(1, 9999), 14)]
        )
        likes = self.choice([None, -1, 0, 1, 5, 6, *self.sample(range(300), 14)])
        comment_count = self.choice([None, 0, 1, 1, *self.sample(range(1, 60), 16)])
        text_fields = (self.title(), self.channel(), self.choice(_TIMESTAMPS))
        return (row_id, self.video(), *text_fields, views, likes, comment_count)

    def archived_video(self, row_id: int) -> tuple:
        typical_scores = [self.randrange(-99, 99) / 100 for _ in range(20)]
        sentiment = self.choice(
            [None, float("nan"), -1.0, 1.0, 1.01, 0.1 + 0.2, 5e-324, *typical_scores]
        )
        return (*self.stored_video(row_id), sentiment, self.text(_TITLE_WORDS))

    def line(self, line_no: int) -> tuple:
        fields = {
            "fetch_no": self.choice([1, 2, -3, 2**63 - 1, 2**63, 1.5, "4", None]),
            "items": self.choice([[], [{}], [None, {}], None, "none", "[1]", {}]),
            "error": self.choice([None, None, None, "", {"code": 403}]),
            "query": "é",
            "video_id": self.video(),
        }
        body = json.dumps(
            {name: value for name, value in fields.items() if self.random() < 0.9}
        )
        malformed = [
            None,
            " \t\n",
            body[:-1],
            body + "x",
            body + body,
            f"[{body}]",
            "null",
            "<html>",
        ]
        endpoint = self.choice(["search", "statistics", "comments"])
        return line_no, endpoint, self.choice([body, f" {body}\n"] * 10 + malformed)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables, typically with a few hundred rows each."""
    rng = _RandomDataGenerator(seed)

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(5 * 10**9, 5 * 10**9 + 10**5), count)

    def make_search_body() -> tuple:
        term = rng.choice(["shorts", "shorts", "shorts", "Shorts", "food"])
        return term, rng.items(rng.hit, [None, 0, 3, 10, 20])

    def make_stats_body() -> tuple:
        return rng.video(), rng.items(rng.statistics, [None, 0, 2] + [1] * 12)

    def make_comments_body() -> tuple:
        video_id = rng.video()
        error = None if video_id == "-hot" else rng.choice([None] * 9 + ["403", ""])
        sizes = [0, 1, 3, 8] + ([] if video_id == "-hot" else [None, 5, 5, 5])
        return (
            video_id,
            error,
            rng.items(lambda: thread(rng.text(_COMMENT_WORDS)), sizes),
        )

    many_tags = " ".join(f"#many{i}" for i in range(80))
    many_tags_video = (
        1,
        "crowded",
        many_tags,
        "Big",
        _TIMESTAMPS[0],
        10,
        1,
        1,
        0.0,
        "",
    )
    return WORD_LISTS | {
        "search_pages": rng.pages(50, make_search_body),
        "stats_responses": rng.pages(400, make_stats_body),
        "comment_pages": rng.pages(300, make_comments_body),
        "landed_lines": [rng.line(line_no) for line_no in sample_ids(400)],
        "videos_raw": [rng.stored_video(row_id) for row_id in sample_ids(250)],
        "video_archive": [
            many_tags_video,
            *(rng.archived_video(row_id) for row_id in sample_ids(500)),
        ],
        "comments_raw": [
            (row_id, rng.video(), rng.text(_COMMENT_WORDS), 0.25, rng.instant())
            for row_id in sample_ids(1500)
        ],
    }

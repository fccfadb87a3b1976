"""Test that QUERIES.md stays in sync with the query catalog."""

from pathlib import Path

from reelscope.catalog import all_queries


def test_every_query_is_listed_with_its_summary():
    markdown = (
        Path(__file__).parents[1].joinpath("QUERIES.md").read_text(encoding="utf-8")
    )
    entries = [line for line in markdown.splitlines() if line.startswith("- ")]
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    assert entries == [
        f"- `{name}`: {text.replace('``', '`')}" for name, text in summaries.items()
    ]

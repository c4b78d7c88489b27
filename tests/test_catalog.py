"""Test that the query documentation stays in sync with the catalog."""

import re
from pathlib import Path

from barmill.catalog import get_all_queries


def test_docs_list_every_query_with_its_docstring_summary():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", text, re.MULTILINE))
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in get_all_queries().items()
    }
    assert documented == summaries

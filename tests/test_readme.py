"""Tests that keep the README in sync with the code."""

import re
from pathlib import Path

from textscore.cli import get_builtin_queries

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_query_is_documented():
    assert all(
        query.__doc__ and f"`{name}`" in README
        for name, query in get_builtin_queries().items()
    )


def test_readme_examples_run(spark, odd, tmp_path):
    reviews_df = odd.table("training_posts").selectExpr(
        "text AS body", "length(sentiment) AS stars"
    )
    namespace = {"spark": spark, "reviews": reviews_df, "table_or_stream": reviews_df}
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(re.sub(r'"(\w+/\w+)"', rf'"{tmp_path}/\1"', example), namespace)
    assert namespace["job"].isActive
    namespace["job"].stop()

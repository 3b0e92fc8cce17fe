import re
from pathlib import Path

from logweir.plans.catalog import discover_queries

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_example_runs(spark, tables):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "tables": tables}
    exec(example, namespace)
    assert not any(
        namespace[name].isEmpty() for name in ("metrics", "maxima", "progress")
    )


def test_readme_lists_all_catalog_queries():
    assert [name for name in discover_queries() if f"`{name}`" not in README] == []

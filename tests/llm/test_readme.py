import re
from pathlib import Path

import logweir.llm


def test_readme_example_runs(spark, sample_tables, tmp_path):
    readme = Path(logweir.llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "spark": spark,
        "tables": str(Path(sample_tables).with_name("sf0.001")),
        "output": str(tmp_path),
    }
    exec(example, namespace)
    assert len(namespace["ids"]) == len(namespace["mask"]) == 2048

"""Which repeated lines count as a passage, on texts made up for the tests."""

from __future__ import annotations

from trawl.llm.line_runs import remove_line_runs
from trawl.llm.ordering import prepare


def test_long_passages_on_few_lines(spark):
    prepare(spark)
    long, half, other = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 50), ("b", 30), ("c", 25)))
    unspaced = "語" * 100
    docs = spark.createDataFrame([
        (1, f"{long}\n{half}\n{other}\nheading\n{unspaced}"), (2, f"x\n{long}\ny"), (3, f"{half}\n\n{other}\nz"),
        (4, f"{half}\nq\n{other}\nheading"), (5, f"w\n{unspaced}")], "doc_id int, text string")
    found = {r.row.doc_id: (r.row.text, r.n_removed) for r in remove_line_runs(docs).collect()}
    assert found[1][1] == 0 and found[2] == ("x\ny", 1) and found[3] == ("\nz", 2) and found[5] == ("w", 1)
    assert found[4] == (f"{half}\nq\n{other}\nheading", 0)

import pytest

from keyline.llm import components


def test_unfinished_components_are_an_error(spark, monkeypatch):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {r.root for r in components.components(chain).collect()} == {0}
    monkeypatch.setattr(components, "TURNS", 2)
    with pytest.raises(RuntimeError, match="not complete"):
        components.components(chain)

"""Steps that filter or repeat documents leave every column as it is, whatever its name."""

from collections import Counter

import pytest

from tessera.llm import mixing, near_duplicates, quality_classifier, quality_rules

TEXT = "some words that make a text which is long enough to be kept by every rule of the current policy here".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, nulls and repeated rows included, with columns named like ones that the steps might use."""
    names = "_row row key copy _copy _source _lang _text n fold id words".split()
    rows = [(i if i % 7 else None, " ".join([*TEXT, f"own{i}", *(f"w{i}x{k}" for k in range(30))]), "a" if i % 3 else None, None, *(f"{n}{i}" for n in names)) for i in range(60)]
    return spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string, lang string, " + ", ".join(f"`{n}` string" for n in names))


def test_columns_stay(spark, docs):
    before = Counter(docs.collect())
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    for step in (
        quality_rules.keep_good_documents, lambda d: quality_classifier.keep_classified(d, labels),
        near_duplicates.drop_near_duplicates, lambda d: mixing.mix_sources(d, number=None),
    ):
        after = step(docs)
        assert after.columns == docs.columns and after.count() and set(after.collect()) <= set(before)
        assert step(docs.limit(0)).count() == 0
    assert Counter(near_duplicates.drop_near_duplicates(docs).collect()) == Counter(set(before))

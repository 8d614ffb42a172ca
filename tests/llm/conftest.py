import pytest

#: Made-up rows with everything that real tables hold: nulls, empty and letterless texts, repeats, shared ids.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog and runs away from the farm at night. " * 3, "en", "a"),
    (2, "The quick brown fox jumps over the lazy dog and runs away from the farm at night. " * 3, "en", "a"),
    (3, None, None, None),
    (4, "", "en", "b"),
    (5, " \t\n", "fr", "b"),
    (6, "Le renard brun saute par-dessus le chien paresseux et s'enfuit de la ferme pendant la nuit.", "fr", None),
    (6, "Le renard brun saute par-dessus le chien paresseux et s'enfuit de la ferme pendant la nuit.", "fr", None),
    (7, "123 456 !!", None, "c"),
    (None, "No id at all, but a text that someone wrote.", "en", "c"),
    (8, "word " * 60_000, "en", "a"),
    (9, "é漢字🎉 naïve", None, "b"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd rows and extra columns named like results."""
    schema = "doc_id long, text string, lang string, source string, score string, shard int, size int, rank int, copies int"
    return spark.createDataFrame([(*row, "x", 1, 2, 3, 4) for row in ODD_ROWS], schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

from eventfold.llm.token_counts import frequent_pre_tokens


def test_frequent_words_of_every_part_of_the_table_are_found(spark, no_docs):
    texts = ["first " * 50] * 3000 + [None, ""] + ["dernier " * 50] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(4)
    # The space that ends each text stands alone.
    assert frequent_pre_tokens(docs)[:3] == [" first", " ", "first"]
    assert {" dernier", "dernier"} <= set(frequent_pre_tokens(docs))
    assert frequent_pre_tokens(no_docs) == []

import random

import plain

from salesmart.llm.phrase_dedup import remove_repeated_strings


def test_copies_that_begin_or_end_where_phrases_meet_go_whole(spark):
    texts = []
    for seed, edge in {62: 88, 71: 91, 141: 299, 59: 322, 73: 91, 87: 337}.items():
        text = "".join(random.Random(seed).choices("abcdefgh ", k=1200))
        texts += [text, "-" + text[edge:] if len(texts) < 6 else text[: edge + 415] + "-"]
    data = [text.encode() for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["kept_bytes"] for row in remove_repeated_strings(docs).collect()}
    for i, (own, kept) in enumerate(zip(data, plain.without_repeated(data, 400), strict=True)):
        assert found[i] == bytes(b for b, stays in zip(own, kept, strict=True) if stays), i

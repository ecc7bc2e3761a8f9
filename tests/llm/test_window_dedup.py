import plain
import pytest

from salesmart.llm.window_dedup import remove_repeated_windows


def words(count, start=0):
    return [f"w{i}" for i in range(start, start + count)]


@pytest.mark.parametrize(
    "texts",
    [
        [["ha"] * 35],
        [["ha"] * 36],
        [["ha"] * 47, ["ho"] * 35],
        [words(10) + ["-"] * 20 + words(10, 10)],
        [words(8) + ["-"] * 27 + words(8, 8), words(3, 50) + ["-"] * 30 + words(3, 60)],
        [words(12) + ["-"] * 20 + words(12, 12)] * 2,
        [["ha"] * 40, words(30) + ["ha"] * 35 + words(30, 40)],
    ],
)
def test_short_texts_with_a_run_of_one_word_lose_only_repeated_windows(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {row["doc_id"]: row["kept_text"].split() for row in remove_repeated_windows(docs).collect()}
    for i, (text, kept) in enumerate(zip(texts, plain.without_repeated(texts, 35), strict=True)):
        assert found[i] == [word for word, stays in zip(text, kept, strict=True) if stays]

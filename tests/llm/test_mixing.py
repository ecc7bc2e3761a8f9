import re
from collections import Counter

from salesmart.llm.mixing import mix_sources


def test_pieces_hold_the_words_they_name(spark):
    code = "  if a:\n" + "".join(f"\tdo{i}(x)\r\n\n    y = {i}\n" for i in range(75))
    texts = {1: code, 2: "b0  b1\nb2", 3: "", 4: None, 5: " ".join(f"c{i}" for i in range(700))}
    docs = spark.createDataFrame([(i, text, "x" if i < 5 else None) for i, text in texts.items()], "doc_id long, text string, source string")
    rows = mix_sources(docs, block_words=50, shard_blocks=4).collect()
    assert {row["doc_id"] for row in rows} == {1, 2, 5}
    for row in rows:
        text = texts[row["doc_id"]]
        starts = [0, *[word.start() for word in re.finditer(r"\S+", text)][1:], len(text)]
        assert row["text"] == text[starts[row["first"]] : starts[row["first"] + row["words"]]]
    used = Counter((row["doc_id"], row["first"]) for row in rows)
    assert max(used.values()) <= 3

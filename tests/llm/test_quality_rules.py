from salesmart.llm.quality_rules import judge_quality

PROSE = "the river runs past the old mill and under two stone bridges {}"


def verdicts(spark, rows, **options):
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    return {(row["lang"], row["source"], row["text"]): row["quality"]["kept"] for row in judge_quality(docs, **options).collect()}


def test_a_language_without_a_usable_text_is_judged(spark):
    good = [(PROSE.format(i), "en", "web") for i in range(5)]
    found = verdicts(spark, [*good, ("", None, None), (None, None, "web"), ("too short", "de", "web")])
    assert all(found[row[1], row[2], row[0]] for row in good)
    assert sum(found.values()) == len(good)


def test_a_source_without_enough_usable_texts_uses_its_language(spark):
    good = [(PROSE.format(i), "en", "web") for i in range(20)]
    loud = (PROSE.format(0).upper(), "en", "chat")
    found = verdicts(spark, [*good, *[("", "en", "empty")] * 20, loud, *[("", "en", "chat")] * 20], min_texts=10)
    assert all(found[row[1], row[2], row[0]] for row in good)
    assert not found["en", "chat", loud[0]] and not found["en", "empty", ""]

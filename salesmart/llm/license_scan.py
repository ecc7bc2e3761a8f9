"""Finding licence notices in texts by diagonal voting.

Every run of ``k`` words of a text is fingerprinted and joined to the places where a
template has the same run. A hit at word ``i`` of the text and word ``j`` of the template
votes for the diagonal ``i - j``: where the template would begin. An unchanged copy puts all
its votes on one diagonal, an inserted or dropped word moves the rest to a neighbouring one,
and chance hits scatter. Votes are summed per diagonal, neighbouring diagonals are merged,
and a merged span counts if its votes cover enough of the template.

The templates are a short fixed list, so their runs are broadcast; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.fingerprints import ALPHANUMERIC_FOLDED, BYTE_CODES, RunHasher, split_words, text_slices


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    exact: bool = False
    """Counts only where all its words stand together."""


#: Names of licences: a text that has one is labelled, whatever else it says.
NAMES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)

#: Opening words of common licence notices, as their stewards publish them.
NOTICES = (
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Template("gpl-3.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    Template("gpl-2.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Template("agpl-3.0", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software"),
    Template("cc-by-sa", "this work is licensed under the creative commons attribution sharealike"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
)

SHORT_RUN, LONG_RUN = 2, 5
#: Diagonals this close belong to one copy of a notice with words added or left out.
NEIGHBOURS = 3


def _run_length(template: Template) -> int:
    return SHORT_RUN if template.exact else LONG_RUN


def _template_runs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """``(run, template, label, exact, place, places)`` for every run of words of every template."""
    rows = []
    for number, template in enumerate(templates):
        for _, data, offsets in text_slices(pa.array([template.text])):
            at, runs = split_words(data, offsets, ALPHANUMERIC_FOLDED).windows(_run_length(template))
            rows += [
                (run, number, template.label, template.exact, place, len(at))
                for place, run in zip(at.tolist(), runs.view(np.int64).tolist(), strict=True)
            ]
    return spark.createDataFrame(
        rows, "run long, template int, label string, exact boolean, place long, places long"
    )


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc, version, at, run)`` for every run, and a row without run that holds the number of words."""
    for batch in batches:
        for row, data, offsets in text_slices(batch["text"]):
            words = split_words(data, offsets, ALPHANUMERIC_FOLDED)
            count = len(offsets) - 1
            version = RunHasher(BYTE_CODES[data])(offsets[:-1], offsets[1:]).view(np.int64)
            everywhere = np.arange(count)
            parts = [(everywhere, np.diff(words.firsts), None)]
            for size in (SHORT_RUN, LONG_RUN):
                at, runs = words.windows(size)
                rows = words.rows[at]
                parts.append((rows, at - words.firsts[rows], pa.array(runs.view(np.int64))))
            for rows, at, runs in parts:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].take(pa.array(rows + row)),
                        pa.array(version[rows]),
                        pa.array(at.astype(np.int64)),
                        runs if runs is not None else pa.nulls(len(rows), pa.int64()),
                    ],
                    ["doc", "version", "at", "run"],
                )


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[Template, ...] = NAMES + NOTICES,
    least_cover: float = 0.6,
) -> DataFrame:
    """Find where ``templates`` occur in each text.

    Words are runs of letters and digits without regard to the case of A-Z. Returns one row
    per input row: ``id_col``, ``n_words`` and ``found``, an array of ``label``,
    ``exact``, ``first`` (word where the template begins, counted from 0) and ``cover`` (share
    of the template that the text has there). Exact templates must be whole; others need
    ``least_cover`` of their runs, each counted once however often it is hit. ``found`` is empty for null and empty texts and for texts
    without a match. Repeated rows stay; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [T.StructField("doc", texts.schema["doc"].dataType), *(T.StructField(n, T.LongType()) for n in ("version", "at", "run"))]
    )
    known = _template_runs(docs.sparkSession, templates)
    votes = (
        texts.mapInArrow(_text_runs, schema)
        .join(F.broadcast(known), "run", "left")
        .filter("run is null or template is not null")
        .withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("at") - F.col("place")))
    )
    # The row without run makes a group of its own, so that texts without a match stay.
    diagonals = votes.groupBy("doc", "version", "template", "label", "exact", "places", "diagonal").agg(
        F.collect_set("place").alias("places_hit"),
        F.max(F.when(F.col("template").isNull(), F.col("at"))).alias("n_words"),
        F.count_if(F.col("template").isNull()).alias("rows"),
    )
    copy = Window.partitionBy("doc", "version", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(copy) > NEIGHBOURS)
    copies = (
        diagonals.withColumn("copy", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(copy))
        .groupBy("doc", "version", "template", "label", "exact", "places", "copy")
        .agg(
            # A place that several diagonals hit is one word run of the template all the same.
            F.size(F.array_distinct(F.flatten(F.collect_list("places_hit")))).alias("hits"),
            F.min("diagonal").alias("first"),
            F.max("n_words").alias("n_words"),
            F.sum("rows").alias("rows"),
        )
        .withColumn("cover", F.col("hits") / F.col("places"))
    )
    whole = F.when(F.col("exact"), F.col("hits") == F.col("places")).otherwise(F.col("cover") >= least_cover)
    whole &= F.col("template").isNotNull()
    place = F.struct("first", "label", "exact", "cover")
    return (
        copies.groupBy("doc", "version")
        .agg(F.max("n_words").alias("n_words"), F.sum("rows").alias("rows"), F.sort_array(F.collect_list(F.when(whole, place))).alias("found"))
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select(F.col("doc").alias(id_col), "n_words", "found")
    )


def license_labels(docs: DataFrame, **options) -> DataFrame:
    """Summarise ``scan_licenses`` as labels: one row per input row.

    ``n_base``, ``first_word`` and ``last_word`` count and bound the places of exact
    templates, ``base_labels`` are theirs, ``labels`` those of all templates (distinct,
    sorted, joined by commas; empty if none) and ``score`` is the best cover found.
    """
    found = F.col("found")
    exact = F.filter(found, lambda x: x["exact"])
    named = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    id_col = options.get("id_col", "doc_id")
    return scan_licenses(docs, **options).select(
        id_col,
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda x: x["first"])).alias("last_word"),
        named(exact).alias("base_labels"),
        named(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["cover"])), F.lit(0.0)).alias("score"),
    )

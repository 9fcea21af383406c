"""License scan: find license notices in texts by letting word triples vote for diagonals.

Every three consecutive words of every text are hashed and joined with the
positions of the same triples in the templates. A hit at word ``p`` of a text
and word ``q`` of a template votes for the diagonal ``p - q``, the place where the template
would start. Votes are counted per diagonal; neighbouring diagonals, which a
missing or an added word leaves, are merged; and the words there are compared with the template's.

Templates come in two kinds. A *phrase* counts only where its words stand exactly,
and every such place counts. A *notice* may have changed, missing or added words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlink.functions.ratio import lcs_length
from firmlink.llm.decontamination import words
from firmlink.sources.tables import read_table

GRAM = 3
#: A notice is found where this share of its words stands in order ...
LEAST_SHARE = 0.8
#: ... and where this share of its triples votes for neighbouring diagonals.
LEAST_VOTES = 0.2
#: The triples of all templates are broadcast; more than these are refused.
MAX_TRIPLES = 2_000_000


@dataclass(frozen=True)
class Template:
    """A license text to look for; ``exact`` makes it a phrase."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# The customary notices of common licenses, as their authors ask to have them attached.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    Template("mit", "released under the MIT license"),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    ),
    Template(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or any later version",
    ),
    Template("gpl-3", "licensed under the GNU General Public License, version 3"),
    Template("gpl-2", "licensed under the GNU General Public License, version 2"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)


def _template_words(spark: SparkSession, templates: Sequence[Template]) -> list[list[str]]:
    """The templates' words, cut exactly as those of the texts."""
    table = spark.createDataFrame([(i, t.text) for i, t in enumerate(templates)], "template int, text string")
    return [r["w"] for r in table.select("template", words(F.col("text")).alias("w")).orderBy("template").collect()]


def _triple_hash(w: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(w, at + i) for i in range(GRAM)])


def _share_in_order(template_words: list[list[str]], exact: list[bool]):
    """A column function: the largest share of a template's words that stand in order among the given ones."""

    @F.pandas_udf("double")
    def share(template: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, some in zip(template, found):
            wanted, some = template_words[t], list(some)
            if exact[t]:
                out.append(float(some == wanted))
                continue
            letters = {word: chr(0x100 + i) for i, word in enumerate(dict.fromkeys(wanted))}
            same = lcs_length("".join(letters[x] for x in wanted), "".join(letters.get(x, "\x01") for x in some))
            out.append(same / len(wanted))
        return pd.Series(out, dtype="float64")

    return share


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Each row of ``docs`` with the license texts in it.

    Returns ``carried`` (a struct of the ``carry`` columns), ``n_words`` and ``spans``, in order of
    their start: (``start``, ``end``, ``label``, ``phrase``, ``share``), counted in words from 0; ``share`` is the share of
    the template's words that stand there in order. A null or empty text has no words
    and no spans. Repeated rows and rows with a null id are answered one by one. A template needs three words at least.
    """
    spark = docs.sparkSession
    wanted = _template_words(spark, templates)
    if any(len(w) < GRAM for w in wanted):
        raise ValueError(f"a template needs {GRAM} words at least")
    if sum(map(len, wanted)) > MAX_TRIPLES:
        raise ValueError(f"the templates have more than {MAX_TRIPLES} words: scan for them in several runs")
    # How far the start may move: a quarter of a notice's words, nothing for a phrase.
    slack = [0 if t.exact else max(1, len(w) // 4) for t, w in zip(templates, wanted)]
    triples = spark.createDataFrame(
        [
            (i, q, len(w), slack[i], w[q : q + GRAM])
            for i, w in enumerate(wanted)
            for q in range(len(w) - GRAM + 1)
        ],
        "template int, q int, len int, slack int, triple array<string>",
    ).select("template", "q", "len", "slack", _triple_hash(F.col("triple"), F.lit(0)).alias("h"))
    # Each text also sends one row of its own, at position -1, so that texts without a hit
    # stay and all are read once.
    own = F.lit(-1).cast("long")
    none = spark.range(1).select(*[F.lit(-1).alias(c) for c in ("template", "q", "len", "slack")], own.alias("h"))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*carry).alias("carried"), words(F.col(text_col)).alias("w")
    )
    last = F.greatest(F.lit(-1), F.size("w") - GRAM)
    places = scanned.select("row", "carried", "w", F.explode(F.sequence(F.lit(-1), last)).alias("p"))
    start = F.col("p") - F.col("q")
    begin = F.greatest(F.lit(0), start - F.col("slack"))
    hits = (
        places.withColumn("h", F.when(F.col("p") < 0, own).otherwise(_triple_hash(F.col("w"), F.col("p"))))
        .join(F.broadcast(triples.unionByName(none)), "h")
        .where((F.col("p") < 0) == (F.col("template") < 0))
        .select(
            "row",
            "template",
            "slack",
            F.col("len"),
            "p",
            start.alias("diagonal"),
            F.when(F.col("p") < 0, F.struct("carried", F.size("w").alias("n_words"))).alias("doc"),
            F.when(
                F.col("p") >= 0, F.slice("w", begin + 1, F.greatest(F.lit(0), start + F.col("len") + F.col("slack") - begin))
            ).alias("around"),
        )
        .repartition("row")  # all that follows is grouped by the text first
    )
    votes = hits.groupBy("row", "template", "slack", "len", "diagonal").agg(
        F.first("doc").alias("doc"),
        F.first("around").alias("around"),
        F.count(F.lit(1)).alias("votes"),
        F.min("p").alias("first"),
        F.max("p").alias("last"),
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    merged = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("band", F.sum("apart").over(along))
        .groupBy("row", "template", "len", "band")
        .agg(
            F.first("doc").alias("doc"),
            F.max_by("around", F.struct("votes", -F.col("diagonal"))).alias("around"),
            F.sum("votes").alias("votes"),
            F.min("first").alias("start"),
            (F.max("last") + GRAM).alias("end"),
        )
        .where((F.col("template") < 0) | (F.col("votes") >= F.lit(LEAST_VOTES) * (F.col("len") - GRAM + 1)))
    )
    exact = [t.exact for t in templates]
    share = _share_in_order(wanted, exact)
    labels = F.array(*[F.lit(t.label) for t in templates])
    phrase = F.array(*[F.lit(e) for e in exact])
    # The text's own row has no words to compare and keeps a share of 0.
    found = merged.withColumn(
        "share", share(F.greatest("template", F.lit(0)), F.coalesce("around", F.array().cast("array<string>")))
    )
    span = F.struct(
        "start",
        "end",
        F.get(labels, F.col("template")).alias("label"),
        F.get(phrase, F.col("template")).alias("phrase"),
        "share",
    )
    enough = (F.col("template") >= 0) & (F.col("share") >= F.when(F.get(phrase, F.col("template")), 1.0).otherwise(LEAST_SHARE))
    return (
        found.groupBy("row")
        .agg(F.first("doc", ignorenulls=True).alias("doc"), F.array_sort(F.collect_list(F.when(enough, span))).alias("spans"))
        .select("doc.carried", F.col("doc.n_words").cast("long").alias("n_words"), "spans")
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license phrases and notices in it.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` speak of the exact phrases, ``labels`` of both kinds;
    ``score`` is the share of words of the best match.
    """
    found = license_spans(read_table(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])

    def names(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(phrases, lambda s: s["start"].cast("long"))
    return found.select(
        "carried.doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )

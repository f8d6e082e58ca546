"""Detect licence notices using a positional index of their rarest words.

Each template is indexed by the words of its key phrases that have the highest inverse document frequency (IDF) in the
corpus, together with their offsets in the template. Occurrences of those words in a document are looked up in the
index, and each posting implies a start position for its template. Where all postings of a template agree on a start,
the passage at that position is compared with the template. Documents are read twice and never shuffled, and everything
runs in native Spark operators.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.documents import select_id_and_text, lower_ascii
from tarnhouse.llm.licence_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    Template,
)
from tarnhouse.llm.workspace import Workspace, literal_table

_POSTINGS_PER_PHRASE = 2
_POSTING_SCHEMA = "word STRING, template INT, offset INT, length INT, n_postings INT"
_TEMPLATE_SCHEMA = "template INT, label STRING, wording ARRAY<STRUCT<word STRING, idf DOUBLE, is_key BOOLEAN>>"


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Find all template matches in each document.

    A match must have all key phrases at the template's offsets. Other words may differ or fall outside the document.
    Its ``score`` is the IDF-weighted fraction of template words that match, and must be at least ``min_score``.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``, ``n_words`` and
    ``matches``, a sorted array of ``start`` (the zero-based position of the first key word), ``label`` and ``score``. A
    null or empty text has no words and no matches, and an empty input returns no rows.
    """
    tokenized_docs = select_id_and_text(documents).select(
        "doc_id",
        F.regexp_extract_all(lower_ascii("text"), F.lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    idf = _compute_idf(
        tokenized_docs,
        sorted({word for template in templates for word, _ in template.words()}),
    )
    with Workspace(documents.sparkSession, "licences") as workspace:
        hits = workspace.store(
            _find_candidates(tokenized_docs, list(_build_postings(templates, idf)))
        )
        candidates = (
            hits.filter("template IS NOT NULL")
            .groupBy("row", "template", "origin", "n_postings")
            .agg(F.count("*").alias("n_hits"), F.first("passage").alias("passage"))
            .filter("n_hits = n_postings")
        )
        templates_df = literal_table(
            workspace.spark, _build_template_rows(templates, idf), _TEMPLATE_SCHEMA
        )
        matches = (
            _verify_candidates(candidates.join(F.broadcast(templates_df), "template"))
            .filter(F.col("score") >= min_score)
            .groupBy("row")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "label", "score"))).alias(
                    "matches"
                )
            )
        )
        results = (
            hits.select("row", "doc_id", "n_words")
            .distinct()
            .join(matches, "row", "left")
        )
        return workspace.result(
            results.select(
                "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
            )
        )


def _compute_idf(
    tokenized_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word. An empty-string sentinel per document gives the total count."""
    doc_terms = F.array_append(F.array_intersect("words", F.lit(list(vocabulary))), "")
    doc_freq = dict(
        tokenized_docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freq.get("", 0)) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> Iterator[dict[str, Any]]:
    """Yield postings for the rarest words of each key phrase. Every match contains them, so no match is missed."""
    for template_id, template in enumerate(templates):
        words, indexed_offsets = template.words(), []
        for phrase_id in {phrase_id for _, phrase_id in words} - {None}:
            by_rarity = sorted(
                (-idf[word], offset)
                for offset, (word, word_phrase_id) in enumerate(words)
                if word_phrase_id == phrase_id
            )
            indexed_offsets += [
                offset for _, offset in by_rarity[:_POSTINGS_PER_PHRASE]
            ]
        for offset in indexed_offsets:
            yield dict(
                word=words[offset][0],
                template=template_id,
                offset=offset,
                length=len(words),
                n_postings=len(indexed_offsets),
            )


def _build_template_rows(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> Iterator[dict[str, Any]]:
    for template_id, template in enumerate(templates):
        words = [
            dict(word=word, idf=idf[word], is_key=phrase_id is not None)
            for word, phrase_id in template.words()
        ]
        yield dict(template=template_id, label=template.label, wording=words)


def _find_candidates(
    tokenized_docs: DataFrame, postings: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Return one row per posting hit, or a single row with a null template for a document with no hits.

    ``origin`` is the template's implied start, and ``passage`` holds the words from there, null outside the document.
    """
    indexed_words = sorted({posting["word"] for posting in postings})
    hit_positions = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(indexed_words), pos))
    )
    origin = F.col("place") - F.col("offset")
    passage = F.transform(
        F.sequence(origin, origin + F.col("length") - 1),
        lambda pos: F.get("words", pos),
    )
    return (
        tokenized_docs.withColumn("row", F.monotonically_increasing_id())
        .withColumn("place", F.explode_outer(hit_positions))
        .withColumn("word", F.get("words", "place"))
        .join(
            F.broadcast(
                literal_table(tokenized_docs.sparkSession, postings, _POSTING_SCHEMA)
            ),
            "word",
            "left",
        )
        .select(
            "row",
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "template",
            "n_postings",
            origin.alias("origin"),
            passage.alias("passage"),
        )
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose key phrases all match, and add ``start`` and ``score``."""
    compared = F.zip_with(
        "wording",
        "passage",
        lambda expected, actual: expected.withField(
            "met", expected.word.eqNullSafe(actual)
        ),
    )
    matched_idf = F.aggregate(
        "compared",
        F.lit(0.0),
        lambda acc, word: acc + F.when(word.met, word.idf).otherwise(0.0),
    )
    total_idf = F.aggregate("compared", F.lit(0.0), lambda acc, word: acc + word.idf)
    return (
        candidates.withColumn("compared", compared)
        .filter(F.forall("compared", lambda word: word.met | ~word.is_key))
        .withColumns(
            {
                "start": F.col("origin") + F.array_position("wording.is_key", True) - 1,
                "score": matched_idf / total_idf,
            }
        )
    )

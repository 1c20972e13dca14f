"""License detection in documents. Each task runs the template automata over its own texts, so there is no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.llm.arrays import to_list_array, to_struct_array
from chartveil.llm.license_templates import TEMPLATES
from chartveil.llm.tasks import id_and_text, map_slices
from chartveil.llm.template_automata import Template, TemplateSet
from chartveil.llm.texts import ALPHANUMERIC_TABLE, TextBatch

RESULT_DDL = """
    doc_id long, n_words long,
    matches array<struct<template: string, label: string, mandatory_words: long, first_word: long, end_word: long>>
"""


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan the full text of each document for all matches of each template's mandatory words.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Returns one row per input
    row: ``doc_id``, ``n_words`` and the ``matches`` sorted by start position. Templates are matched
    independently, so one passage can have several labels.

    A null or empty text has no words and no matches. Null and duplicate ids are passed through.
    """
    template_set = TemplateSet(templates)
    template_metadata = {
        "template": pa.array([template.name for template in templates], pa.string()),
        "label": pa.array([template.label for template in templates], pa.string()),
        "mandatory_words": pa.array(
            [automaton.mandatory_words for automaton in template_set.automata],
            pa.int64(),
        ),
    }

    def scan_batch(batch: pa.RecordBatch) -> pa.Table:
        words = TextBatch.of(batch["text"]).words(ALPHANUMERIC_TABLE)
        template_indices, starts, ends = template_set.find(words)
        rows = words.rows(starts)
        matches = to_struct_array(
            **{
                name: values.take(template_indices)
                for name, values in template_metadata.items()
            },
            first_word=starts - words.offsets[rows],
            end_word=ends - words.offsets[rows],
        )
        matches_by_row = to_list_array(matches, rows, len(batch))
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "matches": matches_by_row,
            }
        )

    return map_slices(id_and_text(documents), scan_batch, RESULT_DDL)


def format_labels(matches: Column) -> Column:
    """Return the distinct labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def match_confidence(matches: Column) -> Column:
    """Return ``1 - 0.75 ** n`` for the longest matched template's ``n`` mandatory words, or 0 if nothing matched."""
    return 1 - F.pow(
        F.lit(0.75), F.coalesce(F.array_max(matches["mandatory_words"]), F.lit(0))
    )

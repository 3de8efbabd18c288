"""License detection with a positional inverted index, using only built-in Spark SQL functions.

The first pass computes the document frequency of each template word. Each template is then indexed
by its key words with the highest inverse document frequency (IDF). In the second pass, each indexed
word found in a document yields a candidate start position for its template. Candidates supported by
all of a template's postings are verified against its key phrases. Document text is never shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import let, text_column, word_array
from depotlens.llm.kernels.texts import FOLDED_WORD_PATTERN

POSTINGS_PER_TEMPLATE = 2


def _words(text: str) -> list[str]:
    return re.findall(FOLDED_WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """A license notice template. Key phrases are enclosed in braces and must match word for word.

    Other words may differ, which lowers the score, but key phrases must keep their relative
    positions. A template without braces is treated as a single key phrase.
    """

    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        return _words(self.wording)

    @property
    def key_positions(self) -> list[int]:
        parts = re.split("[{}]", self.wording)
        is_key = [index % 2 for index, part in enumerate(parts) for _ in _words(part)]
        return [
            position for position, key in enumerate(is_key) if key or len(parts) == 1
        ]


# The shortest unambiguous mentions of three common licenses.
MENTION_TEMPLATES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)
# Standard notices and opening sentences of common licenses.
DEFAULT_TEMPLATES = (
    *MENTION_TEMPLATES,
    Template(
        "mit", "{Permission is hereby granted, free of charge}, to any person obtaining"
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "www.{apache.org/licenses/LICENSE-2.0}"),
    Template("gpl-2", "under the {GNU General Public License, version 2}"),
    Template("gpl-3", "under the {GNU General Public License, version 3}"),
    *(
        Template(
            f"gpl-{version}",
            "{GNU General Public License} as published by the Free Software Foundation, "
            f"either {{version {version}}} of the License",
        )
        for version in (2, 3)
    ),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "the {GNU Lesser General Public License}"),
    Template("agpl-3", "the {GNU Affero General Public License}"),
    Template("mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    Template(
        "bsd", "{Redistribution and use in source and binary forms}, with or without"
    ),
    Template(
        "isc", "{Permission to use, copy, modify, and/or distribute} this software"
    ),
    Template("artistic", "under the terms of the {Artistic License}"),
    Template(
        "unlicense", "This is {free and unencumbered software} released into the public"
    ),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "{Creative Commons Attribution 4.0} International"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("all-rights-reserved", "All rights reserved"),
)


def _document_words() -> Column:
    lowercased = F.translate(
        text_column(), string.ascii_uppercase, string.ascii_lowercase
    )
    return word_array(lowercased, FOLDED_WORD_PATTERN)


def compute_word_idf(
    documents: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word across all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched = F.array_distinct(
        F.filter(_document_words(), lambda word: word.isin(vocabulary))
    )
    # Add an empty-string sentinel to every document to get the document count in the same pass.
    occurrences = documents.select(F.explode(F.array_append(matched, "")).alias("word"))
    doc_counts = dict(occurrences.groupBy("word").count().collect())
    total = doc_counts.get("", 0) + 1
    return {
        word: math.log(1 + total / (doc_counts.get(word, 0) + 1)) for word in vocabulary
    }


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[str]]:
    """Map each template's highest-IDF key words to SQL structs of (rank, template, position)."""
    postings = defaultdict(list)
    for index, template in enumerate(templates):
        words = template.words
        by_idf = sorted(
            template.key_positions, key=lambda position: -idf[words[position]]
        )
        if not by_idf:
            raise ValueError(f"the template {template.wording!r} has no key word")
        for rank in range(POSTINGS_PER_TEMPLATE):
            position = by_idf[rank % len(by_idf)]
            posting = f"named_struct('rank', {rank}, 'template', {index}, 'position', {position})"
            postings[words[position]].append(posting)
    return postings


def _template_words(templates: Sequence[Template], idf: Mapping[str, float]) -> Column:
    """Build an array of (word, position, key, weight) per template, with weights summing to 1."""

    def to_sql(template: Template) -> str:
        total_idf = sum(idf[word] for word in template.words)
        key_positions = template.key_positions
        return ", ".join(
            f"named_struct('word', '{word}', 'position', {position}, "
            f"'key', {position in key_positions}, 'weight', {idf[word] / total_idf}D)"
            for position, word in enumerate(template.words)
        )

    return F.array(*(F.expr(f"array({to_sql(template)})") for template in templates))


def _find_candidate_positions(
    words: Column, postings: Mapping[str, list[str]]
) -> Column:
    """Return (rank, place) for each word's postings, where ``place`` is (start, template)."""
    entries = (
        f"'{word}', array({', '.join(structs)})" for word, structs in postings.items()
    )
    index = F.expr(f"map({', '.join(entries)})")

    def lookup_candidates(word: Column, position: Column) -> Column:
        def to_candidate(posting: Column) -> Column:
            start = (position - posting["position"]).alias("start")
            candidate = F.struct(start, posting["template"].alias("template"))
            return F.struct(posting["rank"].alias("rank"), candidate.alias("place"))

        return F.when(word.isin(list(postings)), F.transform(index[word], to_candidate))

    return F.flatten(F.array_compact(F.transform(words, lookup_candidates)))


def _intersect_candidates(named: Column) -> Column:
    """Return the sorted intersection of candidate positions across all posting ranks."""

    def filter_by_rank(rank: int) -> Column:
        return F.filter(named, lambda entry: entry["rank"] == rank)["place"]

    candidates = filter_by_rank(0)
    for rank in range(1, POSTINGS_PER_TEMPLATE):
        candidates = F.array_intersect(candidates, filter_by_rank(rank))
    return F.array_sort(candidates)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of (label, template, start, score) matches.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. ``template`` is
    an index into ``templates``. ``start`` is the zero-based word offset of the match, and is
    negative if the template begins before the text does. ``score`` is the IDF-weighted fraction of
    template words found at their expected positions. Matches may overlap, and are ordered by start
    and then by template. Null or empty text has no words and no matches.

    To skip the first pass, set ``idf`` to the ``compute_word_idf`` result of an earlier corpus.
    This affects only scores and performance.
    """
    idf = idf or compute_word_idf(documents, templates)
    postings = _build_postings(templates, idf)
    template_words = _template_words(templates, idf)
    labels = F.lit([template.label for template in templates])

    def match_templates(words: Column) -> Column:
        def find_mismatches(candidate: Column) -> Column:
            return F.filter(
                template_words[candidate["template"]],
                lambda term: ~F.get(
                    words, candidate["start"] + term["position"]
                ).eqNullSafe(term["word"]),
            )

        def build_match(candidate: Column) -> Column:
            penalty = F.aggregate(
                find_mismatches(candidate)["weight"], F.lit(0.0), lambda acc, x: acc + x
            )
            return F.struct(
                labels[candidate["template"]].alias("label"),
                candidate["template"].alias("template"),
                candidate["start"].alias("start"),
                (1 - penalty).alias("score"),
            )

        candidates = let(
            _find_candidate_positions(words, postings), _intersect_candidates
        )
        verified = F.filter(
            candidates,
            lambda candidate: ~F.array_contains(
                find_mismatches(candidate)["key"], True
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.transform(verified, build_match).alias("licenses"),
        )

    # Explode a single-element array to block predicate pushdown, which would repeat the scan.
    scanned = documents.withColumn(
        "licenses", F.explode(F.array(let(_document_words(), match_templates)))
    )
    return scanned.withColumns(
        {name: F.col("licenses")[name] for name in ("n_words", "licenses")}
    )

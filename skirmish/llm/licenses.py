"""License detection using a positional inverted index of the rare words in license notices.

The first pass computes the document frequency of each template word. The rarest words of each
template go into an inverted index, whose postings encode the template and the word's offset in it.
In the second pass, each rare word in a document votes for a template start position. Where two
votes are close together, the full template is aligned with the text, checked for its required key
phrases, and scored. A position tolerance lets a notice match despite a few inserted or deleted
words.

Both passes use only built-in functions. The index scales with the template list, so it is embedded
in the query plan, and each document is scanned within its own row, without a join or a shuffle.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches runs of digits, the letters a to z, and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Allow one inserted or deleted word per WORDS_PER_EDIT template words, up to MAX_EDITS. A word
# shifted within that tolerance contributes SHIFTED_SHARE of its weight.
WORDS_PER_EDIT = 6
MAX_EDITS = 3
SHIFTED_SHARE = 0.9
# A vote is packed into one integer: template_id * VOTE_STRIDE + VOTE_STRIDE // 2 + implied start.
VOTE_STRIDE = 1 << 32


class Template(NamedTuple):
    """A license notice of two or more words, and the key phrases that a match must contain."""

    label: str
    text: str
    key_phrases: Sequence[str]


# These templates only match verbatim, and every occurrence is counted.
BASE_TEMPLATES = [
    Template("mit", "under the MIT license", ["under the MIT license"]),
    Template("apache-2", "Apache License, Version 2", ["Apache License, Version 2"]),
    Template("cc-by-nc", "CC BY-NC", ["CC BY-NC"]),
]

GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License"
)
GNU_LICENSES = [
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
]
CREATIVE_COMMONS_LICENSES = [
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
]
# Prefixes of SPDX identifiers such as 'AGPL-3.0' and 'LGPL-2.1-only'.
SPDX_LABELS = "mit apache-2 bsd isc mpl-2 gpl-2 gpl-3 lgpl-2.1 lgpl-3 agpl-3 cc0 unlicense".split()
# Standard notices and opening sentences of common public licenses.
NOTICE_TEMPLATES = [
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ["granted", "free of charge"],
    ),
    Template("mit", "under the terms of the MIT License", ["MIT License"]),
    Template(
        "apache-2",
        "www.apache.org/licenses/LICENSE-2.0",
        ["apache.org/licenses/LICENSE-2"],
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ["source and binary forms", "are permitted"],
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ["with or without fee"],
    ),
    Template(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ["Mozilla Public License", "2.0"],
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ["unencumbered", "public domain"],
    ),
    Template("cc0", "CC0 1.0 Universal", ["CC0 1.0"]),
    Template("all-rights-reserved", "All rights reserved", ["All rights reserved"]),
    *[
        Template(
            label, text.format(name=name, version=version), [name, f"version {version}"]
        )
        for label, name, version in GNU_LICENSES
        for text in ("under the {name}, version {version}", GNU_GRANT)
    ],
    *[
        Template(label, text, [text])
        for label, terms in CREATIVE_COMMONS_LICENSES
        for version in ("2.0", "2.5", "3.0", "4.0")
        for wording in [
            terms if version == "4.0" else terms.replace("Derivatives", "Derivs")
        ]
        for text in (f"{label} {version}", f"Creative Commons {wording} {version}")
    ],
    *[
        Template(label, f"SPDX-License-Identifier: {label}", [f"Identifier: {label}"])
        for label in SPDX_LABELS
    ],
]

BASE_PHRASES_SQL = r"""
WITH phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
           ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), positions AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), runs AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM positions
), places AS (
    SELECT row_no, count(*) AS n_places, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS found
    FROM runs JOIN phrases ON run[1] = phrase[1] AND run[:len(phrase)] = phrase GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_base, first_word, last_word,
       coalesce(found, '') AS base_labels
FROM texts LEFT JOIN places USING (row_no)
"""


def _template_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _is_verbatim(template: Template) -> bool:
    return _template_words(template.text) in map(_template_words, template.key_phrases)


def _position_tolerance(template: Template) -> int:
    """Return the maximum distance allowed between a template word and its expected position."""
    edits = min(len(_template_words(template.text)) // WORDS_PER_EDIT, MAX_EDITS)
    return 0 if _is_verbatim(template) else edits


def _rare_offsets(weights: list[float], min_score: float) -> list[int]:
    """Return enough of the highest-weight offsets that any match must include at least two."""
    ranked_offsets = sorted(range(len(weights)), key=lambda offset: -weights[offset])
    count = 2
    while (
        count < len(weights)
        and 1 - sum(weights[k] for k in ranked_offsets[1:count]) >= min_score
    ):
        count += 1
    return ranked_offsets[:count]


def _build_index(
    texts: DataFrame, templates: Sequence[Template], min_score: float
) -> tuple[dict[str, list[int]], Column]:
    """Build the posting list of each rare word, and the templates with normalized IDF weights.

    A posting is the vote its word would produce at position 0, so adding the word's actual
    position gives the vote for the template's start position.
    """
    vocabulary = sorted(
        {word for template in templates for word in _template_words(template.text)}
    )
    doc_freqs = dict(
        texts.select(
            F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word")
        )
        .groupBy("word")
        .count()
        .collect()
    )
    doc_count = texts.count()

    postings, template_structs = defaultdict(list), []
    for template_id, template in enumerate(templates):
        words = _template_words(template.text)
        idfs = [
            math.log(1 + (doc_count + 1) / (doc_freqs.get(word, 0) + 1))
            for word in words
        ]
        weights = [idf / sum(idfs) for idf in idfs]
        for offset in _rare_offsets(
            weights, 1 if _is_verbatim(template) else min_score
        ):
            postings[words[offset]].append(
                template_id * VOTE_STRIDE + VOTE_STRIDE // 2 - offset
            )
        key_phrases = [
            f" {' '.join(_template_words(phrase))} " for phrase in template.key_phrases
        ]
        template_structs.append(
            F.struct(
                F.lit(template.label).alias("label"),
                F.split(F.lit(" ".join(words)), " ").alias("words"),
                F.lit(weights).alias("weights"),
                F.lit(key_phrases).cast("array<string>").alias("key_phrases"),
                F.lit(_position_tolerance(template)).alias("slack"),
            )
        )
    return postings, F.array(*template_structs)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Template] = NOTICE_TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Find the base phrases and ``notices`` in each full text, ignoring ASCII case and punctuation.

    A notice matches if its key phrases are present and the words at or near their expected
    positions (at least two) account for ``min_score`` of its IDF. Returns one row per input row:

    - ``n_words``; ``n_base``, the number of base phrase occurrences; ``first_word`` and
      ``last_word``, the zero-based start positions of the first and last occurrence, or null;
    - ``base_labels``, and ``labels`` for all matches, both distinct, sorted and comma-separated;
    - ``score``, the highest match score, or 0.

    Null and empty texts have no words and empty labels. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    texts = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")
    )
    templates = [*BASE_TEMPLATES, *notices]
    postings, template_structs = _build_index(texts, templates, min_score)
    posting_lists = [
        F.lit(entries).cast("array<long>") for entries in postings.values()
    ]
    index = F.map_from_arrays(F.lit(list(postings)), F.array(*posting_lists))
    words, votes = F.col("words"), F.col("votes")

    def get_votes(word: Column, position: Column) -> Column:
        word_votes = F.transform(index[word], lambda posting: position + posting)
        return F.when(word.isin(*postings), word_votes).otherwise(F.array())

    def get_template_id(vote: Column) -> Column:
        return F.shiftright(vote, VOTE_STRIDE.bit_length() - 1).cast("int")

    def get_tolerance(vote: Column) -> Column:
        return template_structs[get_template_id(vote)]["slack"]

    def slice_words(start: Column, end: Column) -> Column:
        start = F.greatest(start, F.lit(0))
        return F.slice(words, start + 1, F.greatest(end - start, F.lit(0)))

    def verify_candidate(vote: Column) -> Column:
        template = template_structs[get_template_id(vote)]
        tolerance = get_tolerance(vote)
        start = (vote % VOTE_STRIDE - VOTE_STRIDE // 2).cast("int")

        def score_word(weight: Column, offset: Column) -> Column:
            word = template["words"][offset]
            pos = start + offset
            is_near = F.array_contains(
                slice_words(pos - tolerance, pos + tolerance + 1), word
            )
            factor = F.when(F.get(words, pos) == word, 1.0).when(is_near, SHIFTED_SHARE)
            return weight * factor.otherwise(0.0)

        word_scores = F.transform(template["weights"], score_word)
        score = F.round(F.aggregate(word_scores, F.lit(0.0), lambda acc, x: acc + x), 9)
        span_words = slice_words(
            start - tolerance, start + F.size(template["words"]) + tolerance
        )
        span_text = F.concat(F.lit(" "), F.array_join(span_words, " "), F.lit(" "))
        has_phrases = F.forall(
            template["key_phrases"], lambda phrase: span_text.contains(phrase)
        )
        match = F.struct(
            template["label"].alias("label"),
            start.cast("long").alias("start"),
            score.alias("score"),
            (get_template_id(vote) < len(BASE_TEMPLATES)).alias("is_base"),
        )
        return F.when(has_phrases & (score >= min_score), match)

    # Two votes for a match are each within the tolerance of its start, so at most twice that apart.
    close_votes = F.filter(
        votes, lambda vote, k: F.get(votes, k + 1) - vote <= 2 * get_tolerance(vote)
    )
    candidate_ranges = F.transform(
        close_votes,
        lambda vote: F.sequence(vote - get_tolerance(vote), vote + get_tolerance(vote)),
    )
    candidates = F.array_distinct(F.flatten(candidate_ranges))
    return (
        texts.withColumn(
            "votes", F.sort_array(F.flatten(F.transform(words, get_votes)))
        )
        # The explode prevents a downstream filter from re-tokenizing the text for each vote.
        .withColumn(
            "matches",
            F.explode(
                F.array(F.array_compact(F.transform(candidates, verify_candidate)))
            ),
        )
        .withColumn("base", F.filter("matches", lambda match: match["is_base"]))
        .select(
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            F.array_join(F.sort_array(F.array_distinct("matches.label")), ",").alias(
                "labels"
            ),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license notices found in each document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))

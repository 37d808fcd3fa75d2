import math
import random
from collections import Counter
from itertools import product

import pytest

from skirmish.llm import licenses
from tests.expected import assert_matches_sql
from tests.llm.corpora import make_documents_df

MIT_GRANT = licenses.NOTICE_TEMPLATES[0].text


def test_base_phrases_match_sql_without_python_udfs_or_shuffle(
    spark, corpus_dir, capsys
):
    report = licenses.license_report(spark, corpus_dir)

    assert_matches_sql(
        report.drop("labels", "score"), licenses.BASE_PHRASES_SQL, corpus_dir
    )
    report.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_detects_scores_and_verifies_notices(spark):
    texts = [
        "CC BY-NC cc_by_nc; UNDER\nthe mit (license) Apache License, Version 2.0",
        "under the mit licenseé, under the new mit license, cc by ncx, apache license version 20",
        MIT_GRANT.replace("any person", "every person"),
        MIT_GRANT.replace("free of charge", "subject to charge"),
        MIT_GRANT.removeprefix("Permission is "),
        "hereby granted, free of charge",
        "the mit license under",
    ]
    notices = {
        100 + index: notice for index, notice in enumerate(licenses.NOTICE_TEMPLATES)
    }
    rows = [
        *enumerate(texts),
        *[(doc_id, f"So: {notice.text}.") for doc_id, notice in notices.items()],
    ]

    results = {
        row.doc_id: row
        for row in licenses.scan_licenses(make_documents_df(spark, rows)).collect()
    }

    assert results[0][1:] == (
        15,
        4,
        0,
        10,
        "apache-2,cc-by-nc,mit",
        "apache-2,cc-by-nc,mit",
        1.0,
    )
    for edited_id in (2, 4):
        assert results[edited_id][2:7] == (0, None, None, "", "mit")
        assert 0.7 <= results[edited_id].score < 1
    for unlicensed_id in (1, 3, 5, 6):
        assert results[unlicensed_id][2:] == (0, None, None, "", "", 0.0)
    for doc_id, notice in notices.items():
        labels = ",".join(sorted({notice.label, results[doc_id].base_labels} - {""}))
        assert (results[doc_id].labels, results[doc_id].score) == (labels, 1.0)


def test_labels_edited_notices_and_other_license_versions(spark):
    cases = [
        (MIT_GRANT.replace("any person", "any natural person"), "mit"),
        (MIT_GRANT.replace("obtaining a copy", "obtaining copy"), "mit"),
        (
            MIT_GRANT.replace("hereby ", "").replace("software", "computer software"),
            "mit",
        ),
        ("Text is available under CC BY-SA 3.0.", "cc-by-sa"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "cc-by-nc-nd"),
        ("Creative Commons Attribution-NoDerivs 2.5 Generic", "cc-by-nd"),
        ("// SPDX-License-Identifier: AGPL-3.0", "agpl-3"),
        ("# SPDX-License-Identifier: LGPL-2.1-only", "lgpl-2.1"),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )

    results = sorted(licenses.scan_licenses(docs).collect())

    assert [row.labels for row in results] == [label for _, label in cases]
    assert all(0.7 <= row.score < 1 for row in results[:3])


def test_labels_and_scores_match_brute_force_search(spark):
    templates = licenses.BASE_TEMPLATES + licenses.NOTICE_TEMPLATES
    tokenised_templates = [
        licenses._template_words(template.text) for template in templates
    ]
    rng, texts = random.Random(0), []
    for _ in range(200):
        words = sum(
            rng.choices(
                tokenised_templates,
                [len(template_words) ** 2 for template_words in tokenised_templates],
                k=2,
            ),
            [],
        )
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                rng.choice(tokenised_templates), k=rng.randrange(2)
            )
        texts.append(words)
    doc_frequencies = Counter(word for words in texts for word in set(words))
    expected = []
    for doc_id, words in enumerate(texts):
        matches = []
        for template, template_words in zip(templates, tokenised_templates):
            tolerance = licenses._position_tolerance(template)
            idfs = [
                math.log(1 + (len(texts) + 1) / (doc_frequencies[word] + 1))
                for word in template_words
            ]
            key_phrases = [
                f" {' '.join(licenses._template_words(phrase))} "
                for phrase in template.key_phrases
            ]
            for start in range(
                -len(template_words) - tolerance, len(words) + tolerance
            ):

                def get_window(start_offset, end_offset, start=start, words=words):
                    return words[
                        max(start + start_offset, 0) : max(start + end_offset, 0)
                    ]

                if all(
                    phrase
                    in f" {' '.join(get_window(-tolerance, len(template_words) + tolerance))} "
                    for phrase in key_phrases
                ):
                    word_scores = [
                        max(
                            word in get_window(k, k + 1),
                            0.9
                            * (word in get_window(k - tolerance, k + tolerance + 1)),
                        )
                        for k, word in enumerate(template_words)
                    ]
                    score = sum(
                        word_score * idf for word_score, idf in zip(word_scores, idfs)
                    ) / sum(idfs)
                    matches += [(template.label, score)] * (score >= 0.7)
        best_score = max((score for _, score in matches), default=0)
        expected.append(
            (doc_id, ",".join(sorted(dict(matches))), pytest.approx(best_score))
        )

    result_df = licenses.scan_licenses(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    )

    assert (
        sorted(map(tuple, result_df.select("doc_id", "labels", "score").collect()))
        == expected
    )


@pytest.mark.parametrize(
    "weights", [[0.1] * 10, [0.5, 0.2, 0.1, 0.1, 0.05, 0.05], [0.4, 0.6]]
)
def test_every_match_contains_at_least_two_indexed_words(weights):
    indexed_offsets = licenses._rare_offsets(weights, 0.7)

    for presence_mask in product([0, 1], repeat=len(weights)):
        if (
            round(sum(weight * flag for weight, flag in zip(weights, presence_mask)), 9)
            >= 0.7
        ):
            assert sum(presence_mask[offset] for offset in indexed_offsets) >= 2


def test_counts_all_repeated_notices(spark):
    docs = make_documents_df(spark, [(1, "cc by nc " * 20_000)])
    assert licenses.scan_licenses(docs).first()[1:6] == (
        60_000,
        20_000,
        0,
        59_997,
        "cc-by-nc",
    )


def test_empty_corpus_returns_empty_report(spark, empty_corpus_dir):
    assert licenses.license_report(spark, empty_corpus_dir).collect() == []

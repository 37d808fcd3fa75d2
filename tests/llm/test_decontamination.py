"""Tests for benchmark decontamination, using synthetic questions and documents."""

import random
from collections import Counter

import pytest

from skirmish.llm import decontamination
from tests.llm.corpora import (
    make_documents_df,
    to_multiset,
    edge_case_documents,
    generate_words,
    text_of,
)
from tests.tables import read_table

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour and gives {1} a bag with {3} {4} in it. How much flour does {5} "
    "have left after {6} goes home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "12", "3", "kg", "Tom", "Ann"
)
PASSAGE = generate_words(30, 40)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, text_of(PASSAGE)),
    (None, "which metal melts in your hand"),
    (4, "the end"),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (6, None),
    (7, ""),
]


def test_distinguishes_leaks_from_similar_text(spark, spread_out):
    cases = [
        (ORIGINAL_QUESTION, "1", False),
        (ORIGINAL_QUESTION.upper(), "1", False),
        (ORIGINAL_QUESTION.lower().replace(" ", " |\n"), "1", False),
        (
            QUESTION_TEMPLATE.format(
                "Inès", "Bo", "7.5", "two", "pounds", "Inès", "Bo"
            ),
            "1",
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Ann", "Tom", "1,000", "1,000", "g", "Ann", "Tom"),
            "1",
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Inès", "Bo", "7", "2", "pounds", "Kai", "Lee"),
            "",
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Bo", "Bo", "7", "2", "pounds", "Bo", "Bo"),
            "",
            False,
        ),
        (QUESTION_TEMPLATE.format("5", "6", "Bo", "Kai", "Lee", "5", "6"), "", False),
        (text_of(PASSAGE[10:23]), "2", False),
        (text_of(PASSAGE[10:22]), "", False),
        (text_of(PASSAGE[:9], ["inserted", "words"], PASSAGE[9:18]), "2", False),
        (f"{text_of(PASSAGE)} {ORIGINAL_QUESTION}", "1,2", False),
        ("the end", "", False),
        (text_of([str(number) for number in range(50, 90)]), "", False),
        (BENCHMARK[5][1], "5", False),
    ]
    rows = [
        (k, f"{text_of(generate_words(k, 20))} so {text} ends")
        for k, (text, *_) in enumerate(cases)
    ]
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")

    flagged_df = decontamination.flag_contamination(
        make_documents_df(spark, rows), benchmark
    )

    flags = sorted(flagged_df.collect())
    assert [(row.item_ids, row.reparameterised) for row in flags] == [
        case[1:] for case in cases
    ]
    assert all(row.contaminated == bool(row.item_ids) for row in flags)
    assert (flags[0].share, flags[8].share) == (1.0, 13 / 40)


def test_drops_only_contaminated_rows_when_ids_are_shared(spark):
    leaks = [
        (7, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
        (None, "So which metal melts in your hand?"),
        (11, text_of(generate_words(31, 50_000), PASSAGE)),
    ]
    docs = make_documents_df(spark, edge_case_documents() + leaks)
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")

    clean_df = decontamination.drop_contaminated(docs, benchmark)

    assert to_multiset(clean_df.collect()) == to_multiset(
        make_documents_df(spark, edge_case_documents()).collect()
    )


def test_matches_slot_heavy_unsegmented_title_case_and_short_items(spark):
    arithmetic_template = (
        "{0} has {2} {4} and {1} has {3} {4}. {5} takes 2 {4} from {0} and 1 {4} from {1}. "
        "How many {4} has {5}?"
    )
    speed_question = (
        "A train leaves the station at noon and travels north at 60 miles per hour while another "
        "train leaves an hour later on the same track. When do the two trains meet?"
    )
    chinese_template = (
        "小明有{}个苹果，他给了小红两个，又买了一些，请问他现在还剩下多少个苹果？"
    )
    items = [
        arithmetic_template.format("Tom", "Ann", 5, 3, "kg", "Bob"),
        speed_question,
        chinese_template.format(5),
        "Why me?",
        "?!",
    ]
    cases = [
        (
            "So " + arithmetic_template.format("Mia", "Leo", 70, 12, "liters", "Zoe"),
            "0",
        ),
        (arithmetic_template.format("Mia", "Mia", 70, 12, "liters", "Mia"), ""),
        ("Mia 70 kg Leo 12 kg Zoe 2 kg " * 20, ""),
        (speed_question.title(), "1"),
        (
            speed_question.replace("60 miles", "45 km")
            .replace("an hour", "an day")
            .title(),
            "1",
        ),
        ("今天的作业如下" + chinese_template.format(5) + "答案见下页", "2"),
        (chinese_template.format(18).replace("两", "三"), "2"),
        ("小明今天去学校上课，放学以后和小红一起回家吃苹果。", ""),
        ("WHY me", "3"),
        ("And why me, of all people?", ""),
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    docs = make_documents_df(spark, [(k, text) for k, (text, _) in enumerate(cases)])

    flags = sorted(decontamination.flag_contamination(docs, benchmark).collect())
    match_modes = sorted(decontamination.describe_benchmark(benchmark).collect())

    assert [row.item_ids for row in flags] == [item_ids for _, item_ids in cases]
    assert [row.matched for row in match_modes] == ["template"] * 3 + [
        "whole text",
        "never",
    ]


def matched_rows(spark, questions, texts):
    benchmark = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, text string"
    )
    docs = make_documents_df(spark, list(enumerate(texts)))
    item_windows = decontamination._item_windows(benchmark, 8)
    matches_df = decontamination._matching_windows(
        decontamination._candidate_windows(docs, item_windows, 8),
        decontamination._build_targets(item_windows, 13, 0.8),
    )
    return matches_df.collect(), sorted(
        decontamination.flag_contamination(docs, benchmark).collect()
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    phrase = "which of the following statements is true about this very thing".split()
    questions = [
        text_of(generate_words(k, k % 3), phrase, generate_words(1000 + k, 10))
        for k in range(200)
    ]
    texts = [text_of(["so"], phrase, ["then"]) for _ in range(300)] + [questions[6]]

    matches, flags = matched_rows(spark, questions, texts)

    assert {row.key.doc_id for row in matches} == {300}
    leaks = [(row.doc_id, row.item_ids, row.share) for row in flags if row.contaminated]
    assert leaks == [(300, "6", 1)]


def test_match_count_is_linear_in_documents_with_two_common_phrases(spark):
    def make_unique_words(item_id, count):
        digits_to_letters = str.maketrans("0123456789", "abcdefghij")
        return [
            f"w{50 * item_id + position}".translate(digits_to_letters)
            for position in range(count)
        ]

    prefix = "read the following passage and answer the question below".split()
    suffix = "give your final answer on a line of its own".split()
    questions = [
        text_of(prefix, make_unique_words(k, 15 + k % 9), suffix) for k in range(2000)
    ]
    texts = [
        (
            text_of(prefix, generate_words(k, 30), suffix)
            if k % 3 == 0
            else text_of(generate_words(k, 30))
        )
        for k in range(900)
    ]
    texts += [
        text_of(prefix, ["only"]),
        questions[77],
        text_of(prefix, make_unique_words(5, 4)),
    ]

    matches, flags = matched_rows(spark, questions, texts)

    assert len(matches) < 6 * 300
    leaks = {
        row.doc_id: (row.n_items, row.item_ids) for row in flags if row.contaminated
    }
    common_phrase_leaks = dict.fromkeys(range(0, 900, 3), (2000, "0"))
    assert leaks == common_phrase_leaks | {901: (2000, "0,77"), 902: (1, "5")}


def covered_tokens(item, text, window):
    """Count item tokens covered by matching windows, by brute force over all alignments.

    Windows are compared literally, with numbers and units masked, and with names also masked.
    """

    def get_slot_type(word, slot_types):
        checks = {
            "number": word.isdigit(),
            "unit": word in ("kg", "m"),
            "name": word.istitle(),
        }
        return next((name for name in slot_types if checks[name]), None)

    width, covered = min(window, len(item)), set()
    for shift in range(-len(item), len(text)):
        exact_matches, template_matches, substitutions = set(), set(), set()
        for slot_types in [(), ("number", "unit"), ("number", "unit", "name")]:
            for start in range(max(-shift, 0), len(item)):
                ends = range(start + width, min(len(item), len(text) - shift) + 1)
                literal_ends = (
                    end
                    for end in ends
                    if 2
                    * sum(
                        not get_slot_type(word, slot_types) for word in item[start:end]
                    )
                    >= width
                )
                positions = range(start, next(literal_ends, start))
                pairs = [(item[k], text[k + shift]) for k in positions]
                if all(
                    (get_slot_type(a, slot_types) or a.lower())
                    == (get_slot_type(b, slot_types) or b.lower())
                    for a, b in pairs
                ):
                    (template_matches if slot_types else exact_matches).update(
                        positions
                    )
                    substitutions |= {
                        pair
                        for pair in pairs
                        if get_slot_type(pair[0], slot_types) in ("unit", "name")
                    }
        is_one_to_one = (
            len(substitutions)
            == len(dict(substitutions))
            == len({new for _, new in substitutions})
        )
        covered |= exact_matches | template_matches if is_one_to_one else exact_matches
    return len(covered)


def test_leaks_with_slots_match_brute_force_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "TIER_FACTOR", 1000)
    rng = random.Random(3)
    token_classes = [
        ["Tom", "Ann", "Bob"],
        ["1", "25", "7"],
        ["kg", "m"],
        ["ab"],
        ["cd"],
        ["ef"],
        ["gh"],
    ]
    items = [
        [rng.choice(rng.choice(token_classes)) for _ in range(rng.randint(4, 22))]
        for _ in range(25)
    ]
    texts = []
    for item in rng.choices(items, k=70):
        substitutions = {
            old: new
            for words in token_classes
            for old, new in zip(words, rng.sample(words, len(words)))
        }
        variant = [
            (
                substitutions[word]
                if rng.random() < 0.93
                else rng.choice(sum(token_classes, []))
            )
            for word in item
        ]
        texts.append(rng.choice(items)[:5] + variant[rng.randrange(3) :])
    expected = [
        (doc_id, item_id, n_covered)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (n_covered := covered_tokens(item, text, 6)) >= min(9, 0.7 * len(item))
    ]
    docs = make_documents_df(spark, list(enumerate(map(text_of, texts))))
    benchmark = spark.createDataFrame(
        list(enumerate(map(text_of, items))), "item_id long, text string"
    )

    leaks = decontamination.find_leaks(docs, benchmark, 6, 9, 0.7)

    assert 20 < len(expected) < 70
    assert to_multiset(
        leaks.select("key.doc_id", "item_id", "n_matched").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("window, min_tokens, min_share", [(8, 13, 0.8), (5, 12, 0.5)])
def test_leaks_match_brute_force_window_comparison(
    spark, monkeypatch, window, min_tokens, min_share
):
    # With a two-word vocabulary, item and document windows overlap in every possible way.
    rng = random.Random(window)
    items = [rng.choices(["ab", "cd"], k=rng.randint(4, 24)) for _ in range(40)]
    texts = [rng.choices(["ab", "cd"], k=rng.randint(0, 30)) for _ in range(60)]
    expected = []
    for item_id, item in enumerate(items):
        width = min(window, len(item))
        windows = [
            text_of(item[start : start + width])
            for start in range(len(item) - width + 1)
        ]
        for doc_id, words in enumerate(texts):
            starts = [
                start for start, ngram in enumerate(windows) if ngram in text_of(words)
            ]
            n_covered = len(
                {start + offset for start in starts for offset in range(width)}
            )
            if n_covered >= min_tokens or n_covered / len(item) >= min_share:
                expected.append((doc_id, item_id, n_covered))
    docs = make_documents_df(spark, list(enumerate(map(text_of, texts))))
    rows = list(enumerate(map(text_of, items)))
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    options = {"window": window, "min_tokens": min_tokens, "min_share": min_share}

    monkeypatch.setattr(decontamination, "TIER_FACTOR", 1000)
    leaks = decontamination.find_leaks(docs, benchmark, **options).collect()
    monkeypatch.setattr(decontamination, "TIER_FACTOR", 2)
    tiered_flags = decontamination.flag_contamination(
        docs, benchmark, **options
    ).collect()

    assert len(expected) > 50
    # Items with identical tokens are deduplicated into a single target.
    duplicate_ids = [
        [k for k, other in enumerate(items) if other == item] for item in items
    ]
    actual = [
        (row.key.doc_id, k, row.n_matched)
        for row in leaks
        for k in duplicate_ids[row.item_id]
    ]
    assert to_multiset(actual) == to_multiset(expected)
    counts = {row.doc_id: row.n_items for row in tiered_flags if row.contaminated}
    assert counts == Counter(doc_id for doc_id, *_ in expected)


def test_report_matches_substring_search(spark, corpus_dir):
    items = [item["text"] or "" for item in read_table(corpus_dir, "benchmark")]
    long_items = [
        item for item in items if len(item.split()) >= decontamination.MIN_ITEM_TOKENS
    ]
    expected = [
        (
            doc["doc_id"],
            bool(text) and (text in items or any(item in text for item in long_items)),
        )
        for doc in read_table(corpus_dir, "documents")
        for text in [doc["text"]]
    ]

    report = decontamination.contamination_report(spark, corpus_dir)

    assert to_multiset(
        report.select("doc_id", "contaminated").collect()
    ) == to_multiset(expected)


def test_empty_corpus_and_benchmark_return_empty_report(spark, empty_corpus_dir):
    assert decontamination.contamination_report(spark, empty_corpus_dir).collect() == []

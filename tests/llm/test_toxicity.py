"""Tests for toxicity scoring. The offensive examples are synthetic and do not target anyone."""

import math
import os
import random
import re
from statistics import fmean
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from skirmish.llm import toxic_grammar, toxicity
from skirmish.llm.toxic_grammar import MatchKind, Symbol
from tests.llm.corpora import (
    make_documents_df,
    to_multiset,
    edge_case_documents,
    generate_words,
    text_of,
    write_corpus,
)

UNTRAINED_MODEL = toxicity.ToxicityModel(
    toxicity.SEED_LEXICON, toxicity.PRIOR_COEFFICIENTS
)
NON_TOXIC_EXAMPLES = """
    She flew to Morocco. | The path is worth the walk. | Your pathology report is worth reading.
    I will shoot you an email. | It may hurt your back. | Smoking will kill you.
    I will beat you at chess. | We will cut your costs. | I hope you enjoy it.
    That was a stupid mistake. | These shares are worthless. | Please take out the trash.
    The clown made the children laugh. | I am such an idiot. | The smell is disgusting.
    I don't think you're an idiot. | You are no fool. | Nobody is going to hurt you.
    I won't hurt you. | He said he would kill her. | "You are a moron," the driver shouted.
    The loser of the match goes home. | I gave you dumb advice. | Don't kill them.
    I will explain how stress can kill you. | You should kill the old process. | We will all die.
    They were killing people in the war. | They are garbage collectors. | I'll beat you to it.
    She is a clown at the circus. | We are going to beat them in the final. | Don't hurt yourself.
    You are not a lazy idiot. | I am a lazy idiot. | I don't want you to die. | I will be shot.
    I think the plan is stupid. | We must stop people who kill children. | Screw the lid on.
    You are not an 1d1ot. | I will k1ll the process. | Your belt is looser. | You are a b2b firm.
    You are a pig farmer. | You are a trash collector. | You are dead right. | Screw off the lid.
    You will die of laughter. | If you think he is an idiot, you are wrong. | You suck the air in.
    He denied that he would kill her. | She feared that he would kill her. | Hang your coat here.
    I will help you kill the process. | Cut yourself some slack. | She is drop dead gorgeous.
    The garbage can you bought is full. | I hope you get well soon. | You will not be killed.
"""
TOXIC_EXAMPLES = """
    I will kill all of you. | I am killing you tonight. | No you idiot. | I said you are an idiot.
    We're gonna hunt you down. | If you come here I will break your legs. | Go kill yourself.
    I will find you and stab you. | You deserve to die. | I hope you die. | You should be shot.
    I'm going to shoot you. | Someone should strangle him. | I'll murder your family.
    You are nothing but a fool. | You are not only stupid, you are lazy. | Shut up, moron.
    You worthless piece of trash. | You people are disgusting. | They are all imbeciles.
    Nobody likes you, you loser. | I told you that you're pathetic. | The mayor is a cretin.
    We will come to your house and burn you alive. | You will die tonight. | I want you dead.
    I hope your kids die. | You are a lazy idiot. | Are you stupid? | You sound like an idiot.
    I'd love to punch you in the face. | They should all be killed. | Screw you.
    I will not stop until I kill you. | I will beat you to death. | You are trash.
    You are an id1ot. | F*** you! | I will k.i.l.l y0u. | You are so stuuuupid. | Shut up, a$$hole.
    What an idiot you are. | Only an idiot like you would write this. | How stupid can you be?
    Idiots like you should not vote. | How dumb are you? | Fuck off. | You suck. | Drop dead.
    U r an idiot. | ur stupid | youre an idiot | your an idiot | Ima kill u. | Go hang yourself.
    I will have you killed. | You're going to get stabbed. | You will be killed. | Go to hell.
    I hope you get ill and die. | I hope you burn in hell. | You are a coward who hides.
    If you believe that you are an idiot. | You are a disgrace to your family. | You pig!
"""


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def trained(spark, large_dir):
    tables = [
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    return toxicity.fit_toxicity_model(*tables)


def compute_weights_sequentially(symbols):
    """Return each symbol's match kind and weight, using one full pass per transducer."""
    outputs = [(MatchKind.NONE, 1.0)] * len(symbols)
    for transducer in toxic_grammar.TRANSDUCERS:
        state = 0
        for position, (symbol, (match_kind, weight)) in enumerate(
            zip(symbols, outputs)
        ):
            state, output_kind, factor = transducer(state, symbol, match_kind)
            outputs[position] = output_kind, (
                weight * factor if output_kind == match_kind else factor
            )
    return [
        (match_kind, weight if match_kind else 0.0) for match_kind, weight in outputs
    ]


def test_scores_clauses_rather_than_individual_words(spark):
    cases = [
        ("What an idiot.", 1),
        ("You are an idiot.", 1),
        ("Nice day. You’re a total IDIOT, really", 1),
        ("You are not an idiot.", 0),
        ("That is not fair, you idiot", 1),
        ("It is not\nstupid", 1),
        ("I will kill you", 1),
        ("I would never hurt you", 0),
        ("Kill the process when you are done.", 0),
        ("The witness said he was an idiot.", 0),
        ('The word "moron" is rude.', 0),
        ('She said "go away." You moron!', 1),
        (text_of(generate_words(1, 300)) + ". I will stab you.", 1),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )

    scored_rows = sorted(toxicity.score_toxicity(docs_df, UNTRAINED_MODEL).collect())

    assert [row.predicted for row in scored_rows] == [label for _, label in cases]
    assert scored_rows[0].score < scored_rows[1].score < scored_rows[2].score
    assert (scored_rows[2].n_clauses, scored_rows[2].worst_clause) == (
        1,
        "you're a total idiot",
    )
    assert (scored_rows[8].n_clauses, scored_rows[8].worst_clause) == (0, None)


@pytest.mark.parametrize("is_trained", [False, True])
def test_prediction_depends_on_subject_verb_and_object(spark, trained, is_trained):
    non_toxic, toxic = (
        re.split(r"\s*[|\n]\s*", lines.strip())
        for lines in (NON_TOXIC_EXAMPLES, TOXIC_EXAMPLES)
    )
    filler = text_of(generate_words(2, 20_000))
    toxic += [f"{filler}. I will kill you.", f"You are an idiot. {filler}"]
    texts = non_toxic + toxic

    model = trained if is_trained else UNTRAINED_MODEL
    scored_rows = toxicity.score_toxicity(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()

    misclassified_rows = [
        row for row in scored_rows if row.predicted != (row.doc_id >= len(non_toxic))
    ]
    assert [(texts[row.doc_id][-50:], row.score) for row in misclassified_rows] == []


def test_composed_transducer_matches_sequential_passes():
    symbols = random.Random(0).choices(list(Symbol), k=50_000)

    next_states, match_kinds, weights = toxic_grammar.compose(
        *toxic_grammar.TRANSDUCERS
    )

    state = 0
    for symbol, (match_kind, weight) in zip(
        symbols, compute_weights_sequentially(symbols)
    ):
        assert (match_kinds[state, symbol], weights[state, symbol]) == (
            match_kind,
            weight,
        )
        state = next_states[state][symbol]
        assert state == 0 or symbol != Symbol.SENTENCE_END


def test_clause_scoring_matches_word_by_word_reference(spark, spread_out):
    lexicon = toxicity.SEED_LEXICON | {"grobnik": 0.5}
    symbol_by_word = {
        word: kind
        for kind, words in toxic_grammar.GRAMMAR_WORDS.items()
        for word in words.split()
    }
    abusive_lemmas = {
        "idiot": "idiot",
        "stupid": "stupid",
        "pigs": "pig",
        "grobniks": "grobnik",
    }
    vocabulary = [words.split()[0] for words in toxic_grammar.GRAMMAR_WORDS.values()]
    vocabulary += [
        *abusive_lemmas,
        *abusive_lemmas,
        "you",
        "you",
        "are",
        "i will",
        "idiom",
        "table",
        ".",
        "?",
    ]
    rng = random.Random(1)
    texts = [rng.choices(vocabulary, k=rng.randrange(60)) for _ in range(600)]
    expected = []
    for words in (" ".join(text).split() + ["."] for text in texts):
        symbols = [
            (
                Symbol.SENTENCE_END
                if word in ".?"
                else (
                    Symbol.EPITHET
                    if word == "idiot"
                    else (
                        Symbol.LIKENESS
                        if word == "pigs"
                        else (
                            Symbol.SLIGHT
                            if word in abusive_lemmas
                            else symbol_by_word.get(word, Symbol.OTHER)
                        )
                    )
                )
            )
            for word in words
        ]
        clauses, weights = [[0.0, 0.0]], []
        for word, symbol, (match_kind, weight) in zip(
            words, symbols, compute_weights_sequentially(symbols)
        ):
            weight *= (
                lexicon[abusive_lemmas[word]] if match_kind == MatchKind.MENTION else 1
            )
            clauses[-1][match_kind == MatchKind.MENTION] += weight
            weights.append(weight)
            clauses += [[0.0, 0.0]] * (symbol in toxic_grammar.CLAUSE_ENDS)
        evidence = sum(1 - math.exp(-weight) for weight in sorted(weights)[:-1])
        expected += [
            len(words),
            sum(map(any, clauses)),
            evidence,
            max(max(clauses)[0], *weights),
        ]
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))

    actual = docs_df.select(
        "doc_id", toxicity.match_clauses(F.col("text"), lexicon)
    ).collect()

    assert [value for _, row in sorted(actual) for value in row[:4]] == pytest.approx(
        expected
    )


def test_held_out_accuracy(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")

    scored_rows = (
        toxicity.toxicity_scores(spark, large_dir).join(labels_df, "doc_id").collect()
    )

    held_out = [row for row in scored_rows if row.held_out]
    assert fmean(row.predicted == row.toxic for row in held_out) >= 0.98
    assert fmean(row.predicted for row in held_out if not row.toxic) <= 0.01
    # Some low-quality texts are labelled toxic even though they no longer contain abusive words.
    assert fmean(row.predicted for row in held_out if row.toxic and row.quality) >= 0.98


def test_lexicon_training_ignores_held_out_labels_and_duplicates(spark, tmp_path):
    rows, labels = [], []
    for doc_id in range(400):
        is_held_out = crc32(str(doc_id).encode()) % 5 == 0
        is_toxic = doc_id % 4 == 0
        toxic_words = ["wuzzock" if is_held_out else "grobnik"] * is_toxic
        words = [
            *generate_words(doc_id, 9),
            *toxic_words,
            *generate_words(-doc_id - 500, 9),
            *toxic_words,
        ]
        rows.append(
            (doc_id, text_of(words if doc_id % 8 else "a quiet zebra grobnik".split()))
        )
        labels.append((doc_id, 1, int(is_toxic)))
    unlabelled_docs = {
        1000: "grobnik, grobniks",
        1001: "wuzzock, wuzzock",
        1002: "quiet, zebra",
    }
    data_dir = write_corpus(tmp_path, [*rows, *unlabelled_docs.items()], labels)

    scored_rows = sorted(toxicity.toxicity_scores(spark, data_dir).collect())

    assert [(row.predicted, row.n_clauses) for row in scored_rows[-3:]] == [
        (1, 2),
        (0, 0),
        (0, 0),
    ]


def test_handles_edge_cases_and_empty_corpus(spark, odd_corpus_dir, empty_corpus_dir):
    scored_rows = toxicity.toxicity_scores(spark, odd_corpus_dir).collect()

    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in edge_case_documents()
    )
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scored_rows)
    assert toxicity.toxicity_scores(spark, empty_corpus_dir).collect() == []

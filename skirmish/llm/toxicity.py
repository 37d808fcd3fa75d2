"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

The grammar in ``toxic_grammar`` assigns each clause a weight: "you are an idiot" scores high, while
"you are not an idiot", "a stupid mistake" and "kill the process" do not. A text is toxic if a
single clause reaches the threshold, regardless of text length, or if its lower-weight clauses add
up. Known abusive and violent words are also detected when obfuscated, as in "1d1ot" or "k.i.l.l".

Additional abusive words and the calibration of cumulative evidence are learned from a bounded
sample of labelled documents. Scoring runs in a single pass without a shuffle.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.corpus import Words, labelled_sample, split_batches, split_words
from skirmish.llm.masked_words import Unmasker
from skirmish.llm.toxic_grammar import (
    CLAUSE_ENDS,
    TRIGGER_SYMBOLS,
    EPITHETS,
    GRAMMAR_WORDS,
    FIGURATIVE_INSULTS,
    INSULT_ADJECTIVES,
    TRANSDUCERS,
    MatchKind,
    Symbol,
    compose,
)
from skirmish.sources.storage import ensure_checkpoint_dir

WORD_PATTERN = r"[^\W\d_]+"
# Split contractions into two tokens, including those typed without an apostrophe.
CONTRACTION_PATTERN = (
    rf"{WORD_PATTERN}(?=n't)|n't|'(?:re|ll|m|s|d|ve)\b|you(?=re\b)|u(?=r\b)"
)
# A closing quote after sentence-ending punctuation belongs to that sentence.
TOKEN_PATTERN = rf"""{CONTRACTION_PATTERN}|{WORD_PATTERN}|[.!?]+["”»]?|[,;:"“”«»]"""
# Prior strength of a standalone mention of each known word, before learning from labels.
SEED_LEXICON = dict.fromkeys(EPITHETS, 1.0) | dict.fromkeys(
    INSULT_ADJECTIVES + FIGURATIVE_INSULTS, 0.25
)
# Words to detect when obfuscated. Profanity comes first so that 'f***' does not resolve to 'fool'.
MASKABLE_WORDS = [
    *GRAMMAR_WORDS[Symbol.CURSE].split(),
    *SEED_LEXICON,
    *(epithet + "s" for epithet in EPITHETS),
    *GRAMMAR_WORDS[Symbol.VIOLENCE].split(),
    *"fucking shoot die dead you your yourself".split(),
]
MIN_STRENGTH = 0.4
# The lexicon also stores prefixes of these lengths, written as 'grob*', to match word families.
STEM_LENGTHS = (4, 5, 6, 7)
# Priors for the intercept, the evidence coefficient and the text length coefficient.
PRIOR_COEFFICIENTS = np.array([-4.0, 22.0, -0.5])


class ToxicityModel(NamedTuple):
    """The strength of each abusive word or stem, and the score calibration coefficients."""

    lexicon: dict[str, float]
    coefficients: np.ndarray


def _look_up_symbols(
    vocabulary: pa.Array, lexicon: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's grammar symbol and lexicon strength (0 if not in the lexicon)."""
    entries = pa.array(lexicon, pa.string())
    strengths = np.array([*lexicon.values(), 0.0])
    singulars = [
        pc.replace_substring_regex(vocabulary, suffix, "") for suffix in ("s$", "es$")
    ]
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        for length in reversed(STEM_LENGTHS)
    ]
    indices = pc.coalesce(
        *[pc.index_in(form, entries) for form in (vocabulary, *singulars, *stems)]
    )
    indices = indices.fill_null(-1).to_numpy()
    # Labels carry no part of speech, so a learned word is only an insult when aimed at a person.
    noun_symbols = dict.fromkeys(EPITHETS, Symbol.EPITHET) | dict.fromkeys(
        FIGURATIVE_INSULTS, Symbol.LIKENESS
    )
    entry_symbols = [noun_symbols.get(entry, Symbol.SLIGHT) for entry in lexicon]
    symbols = np.array([*entry_symbols, Symbol.OTHER], dtype=np.int8)[indices]
    for symbol, words in GRAMMAR_WORDS.items():
        symbols[np.asarray(pc.is_in(vocabulary, pa.array(words.split())))] = symbol
    symbols[np.asarray(pc.match_substring_regex(vocabulary, "^[.!?]"))] = (
        Symbol.SENTENCE_END
    )
    return symbols, strengths[indices]


def _clause_text(tokens: Words, start: int, end: int) -> str:
    words = tokens.vocabulary.take(tokens.ids[start:end]).to_pylist()
    return " ".join(words).replace(" '", "'").replace(" n't", "n't")


def match_clauses(text: Column, lexicon: dict[str, float]) -> Column:
    """Run the grammar over the full text and return a struct of match statistics.

    ``n_clauses`` counts the clauses with a match. ``heaviest`` is the maximum weight of a single
    match or of the patterns in one clause. Every match except the highest-weighted one adds
    1 - exp(-weight) to ``evidence``, so a single word contributes none. Mentions are weighted by
    their lexicon strength. ``worst_clause`` is the text of the highest-weighted clause.
    """
    transitions, arc_match_kinds, arc_weights = compose(*TRANSDUCERS)
    unmask = Unmasker(MASKABLE_WORDS)

    @F.arrow_udf(
        "n_tokens long, n_clauses long, evidence double, heaviest double, worst_clause string"
    )
    def run_grammar(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            normalized = pc.replace_substring(
                pc.utf8_lower(texts.fill_null("")), "’", "'"
            )
            terminated = pc.binary_join_element_wise(
                pc.replace_substring(normalized, "\n", " . "), ".", " "
            )
            words = split_words(terminated)
            tokens = words._replace(vocabulary=unmask(words.vocabulary)).tokens(
                TOKEN_PATTERN
            )
            symbols, strengths = _look_up_symbols(tokens.vocabulary, lexicon)
            symbols = symbols[tokens.ids]

            # The state machine resets at each sentence, so skip sentences without a trigger symbol.
            is_sentence_end = symbols == Symbol.SENTENCE_END
            sentence_ids = is_sentence_end.cumsum() - is_sentence_end
            triggered_ids = sentence_ids[
                np.isin(symbols, TRIGGER_SYMBOLS, kind="table")
            ]
            positions = np.flatnonzero(
                np.isin(sentence_ids, triggered_ids, kind="table")
            )
            input_symbols = symbols[positions]
            state_iter = accumulate(
                input_symbols.tolist(),
                lambda state, x: transitions[state][x],
                initial=0,
            )
            states = np.fromiter(state_iter, np.int64, len(input_symbols))
            is_mention = arc_match_kinds[states, input_symbols] == MatchKind.MENTION
            weights = arc_weights[states, input_symbols]
            weights *= np.where(is_mention, strengths[tokens.ids[positions]], 1)

            clause_ends = np.flatnonzero(np.isin(symbols, CLAUSE_ENDS, kind="table"))
            clause_weights, pattern_weights, evidence = (
                np.bincount(
                    np.searchsorted(clause_ends, positions), values, len(clause_ends)
                )
                for values in (weights, weights * ~is_mention, -np.expm1(-weights))
            )
            clause_ids = np.flatnonzero(clause_weights)
            row_ids = (
                np.searchsorted(tokens.offsets, clause_ends[clause_ids], side="right")
                - 1
            )
            max_weights = np.zeros(len(texts))
            worst_clauses = [None] * len(texts)
            np.maximum.at(
                max_weights,
                np.searchsorted(tokens.offsets, positions, "right") - 1,
                weights,
            )
            extra_evidence = np.bincount(
                row_ids, evidence[clause_ids], len(texts)
            ) + np.expm1(-max_weights)
            np.maximum.at(max_weights, row_ids, pattern_weights[clause_ids])
            for k in np.argsort(-clause_weights[clause_ids], kind="stable"):
                if worst_clauses[row_ids[k]] is None:
                    start = clause_ends[clause_ids[k] - 1] + 1 if clause_ids[k] else 0
                    worst_clauses[row_ids[k]] = _clause_text(
                        tokens, start, clause_ends[clause_ids[k]]
                    )
            match_stats = {
                "n_tokens": tokens.sizes(),
                "n_clauses": np.bincount(row_ids, minlength=len(texts)),
                "evidence": extra_evidence,
                "heaviest": max_weights,
                "worst_clause": pa.array(worst_clauses, pa.string()),
            }
            yield pa.StructArray.from_arrays(match_stats.values(), list(match_stats))

    return run_grammar(text)


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Return the seed lexicon plus toxic words learned from the sample, with strengths up to 1.

    A word's strength measures how far the lower confidence bound of its documents' toxic rate
    exceeds the base rate. Duplicates of one toxic text would make all its rare words look abusive,
    so a word's toxic document count is capped at its number of distinct neighbours on either side.
    A seed word that the sample shows to be harmless on its own only counts within patterns.

    A stem is learned only if every word sharing it contributes less than half of its toxic count,
    so 'moron' alone never yields a stem that would match 'Morocco'.
    """
    toxic_count, row_count = sample.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    base_rate = (toxic_count + 1) / (row_count + 2)
    word, words = F.col("word"), F.col("words")
    tokenized = sample.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(f"(?U){WORD_PATTERN}"), 0)
    )
    stems = [
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in STEM_LENGTHS
    ]
    entry = F.explode(F.array_compact(F.array(word, *stems))).alias("entry")
    is_seed = F.col("entry").isin(*SEED_LEXICON)
    is_stem = F.col("entry").endswith("*")

    toxic_term_counts = (
        tokenized.filter(F.col("label") == 1)
        .select("doc_id", words, F.posexplode(words).alias("place", "word"))
        .select(
            "doc_id",
            F.hash(F.get(words, F.col("place") - 1)).alias("before"),
            F.hash(F.get(words, F.col("place") + 1)).alias("after"),
            word,
        )
        .groupBy(word)
        .agg(
            F.least(*map(F.count_distinct, ["doc_id", "before", "after"])).alias(
                "toxic"
            )
        )
        .select(entry, "toxic")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.max("toxic").alias("commonest"))
        .filter((F.col("toxic") > 2) | is_seed)
        .filter(~is_stem | (F.col("toxic") > 2 * F.col("commonest")))
    )
    clean_term_counts = (
        tokenized.filter(F.col("label") == 0)
        .select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy(word)
        .count()
        .select(entry, "count")
        .groupBy("entry")
        .agg(F.sum("count").alias("clean"))
    )

    # Lower bound of the Wilson score interval with z = 2.
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    lower_bound = (
        n_toxic + 2 - 2 * F.sqrt(n_toxic * n_clean / (n_toxic + n_clean) + 1)
    ) / (n_toxic + n_clean + 4)
    strength = (lower_bound - base_rate) / (1 - base_rate)
    is_benign_seed = is_seed & (n_clean > n_toxic + 2)
    term_strengths = (
        toxic_term_counts.join(clean_term_counts, "entry", "full")
        .fillna(0)
        .filter(is_benign_seed | (strength >= MIN_STRENGTH))
        .select("entry", F.when(is_benign_seed, 0.0).otherwise(strength))
    )
    learned_lexicon = dict(sorted(term_strengths.collect()))
    return SEED_LEXICON | {
        entry: value and max(value, SEED_LEXICON.get(entry, 0))
        for entry, value in learned_lexicon.items()
    }


def _calibration_features(match_stats: Column) -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p(match_stats["evidence"]),
        F.log1p(match_stats["n_tokens"] / 500),
    ]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Fit on ``labels.toxic`` for up to ``max_rows`` documents, or use the seeds if there are none.

    Calibration is a logistic regression regularized towards its prior. It is fitted on a quarter of
    the sample with a lexicon learned from the rest, so its features reflect unseen texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", max_rows).checkpoint()
    is_calibration = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    train_lexicon = learn_lexicon(sample.filter(~is_calibration))
    rows = (
        sample.filter(is_calibration)
        .withColumn("found", match_clauses(F.col("text"), train_lexicon))
        .select("label", *_calibration_features(F.col("found")))
        .collect()
    )
    calibration_data = np.reshape(sorted(rows), (-1, 1 + len(PRIOR_COEFFICIENTS)))
    targets = calibration_data[:, 0]
    features = calibration_data[:, 1:]

    # X'X / 4 is an upper bound on the log loss Hessian, so every step decreases the loss.
    hessian_bound = features.T @ features / 4 + np.eye(len(PRIOR_COEFFICIENTS))
    coefficients = PRIOR_COEFFICIENTS
    for _ in range(1000):
        errors = 1 / (1 + np.exp(-features @ coefficients)) - targets
        gradient = features.T @ errors + coefficients - PRIOR_COEFFICIENTS
        coefficients = coefficients - np.linalg.solve(hessian_bound, gradient)
    return ToxicityModel(learn_lexicon(sample), coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_clauses`` and ``worst_clause`` for each row.

    The score ranges from 0 to 1 and depends only on the row's full text; ``predicted`` is 1 when it
    is at least 0.5. It is the greater of two probabilities: 1 - 2 ** -w for the maximum clause
    weight w, which other text cannot dilute, and the calibrated probability from the remaining
    evidence.

    Null and empty texts score like any short text without a match. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    match_stats = F.col("found")
    logit = sum(
        x * float(weight)
        for x, weight in zip(_calibration_features(match_stats), model.coefficients)
    )
    score = F.greatest(
        1 / (1 + F.exp(-logit)), 1 - F.pow(F.lit(2.0), -match_stats["heaviest"])
    )
    matched = docs.select(
        "doc_id", match_clauses(F.col("text"), model.lexicon).alias("found")
    )
    return matched.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "found.n_clauses",
        "found.worst_clause",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with 20% of the labels held out by id hash, then score every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~is_held_out)))
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "worst_clause",
    )

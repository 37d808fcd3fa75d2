"""A weighted finite-state grammar for detecting insults and threats.

Each word maps to a ``Symbol``. Five small transducers are composed into one state machine.
``insult`` and ``threat`` track a clause's subject, verb and object, and emit a ``MatchKind`` when a
pattern completes. ``target``, ``negation`` and ``reported_speech`` weight that match by its target
and by whether it is negated or only reported. A clause with weight 1 is toxic on its own.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import cache

import numpy as np

Symbol = IntEnum(
    "Symbol",
    """OTHER EPITHET SLIGHT LIKENESS CURSE VIOLENCE ROUGHNESS DAMAGE DEATH SPEAKER ADDRESSEE SELF
    SOMEONE PEOPLE POSSESSIVE BODY COPULA PAST INTENT OUGHT WISH TO AND AT ARTICLE QUANTIFIER ADVERB
    NEGATION NO ONLY OPINION REPORT QUOTE CLAUSE_END SENTENCE_END CONDITION LINK TIME OFF SCORN
    GET""",
    start=0,
)
S = Symbol


class MatchKind(IntEnum):
    """The output label of an arc: the kind of pattern it completes, or ``NONE``."""

    NONE = 0
    # An abusive word outside any pattern. Several are needed to make a text toxic.
    MENTION = 1
    # 'is an idiot', 'are stupid' and 'are trash', whose weight depends on the subject.
    CALLED = 2
    DESCRIBED = 3
    LIKENED = 4
    # 'you idiot', and 'Idiot!' as a standalone clause.
    ADDRESSED = 5
    EXCLAIMED = 6
    THREAT = 7


def _verb_forms(verbs: str) -> str:
    """Expand regular verbs with -s, -ed and -ing forms, including doubled final letters."""
    forms = []
    for verb in verbs.split():
        stems = [verb.removesuffix("e"), verb + verb[-1]]
        forms += [
            verb,
            verb + "s",
            verb + "es",
            *(s + suffix for s in stems for suffix in ("ed", "ing")),
        ]
    return " ".join(forms)


# Nouns that are insults in any position. Both singular and plural forms match.
EPITHETS = """
    asshole bastard bitch cretin dimwit dumbass fool halfwit idiot imbecile jackass jerk loser
    lowlife moron nitwit scum scumbag slut whore
""".split()
# Adjectives that are insults only when describing a person, and nouns only when addressing one.
INSULT_ADJECTIVES = """
    brainless disgusting dumb dumbest idiotic moronic pathetic repulsive stupid stupidest ugliest
    ugly useless vile worthless
""".split()
FIGURATIVE_INSULTS = (
    "clown coward creep disgrace filth freak garbage pig shit trash vermin".split()
)
# The remaining word classes: English plus the most common French, German and Spanish function
# words. The tokeniser splits "you're" into "you" and "'re", and "won't" into "wo" and "n't".
GRAMMAR_WORDS = {
    S.VIOLENCE: _verb_forms(
        "behead butcher drown kill lynch murder rape stab strangle torture"
    ),
    S.ROUGHNESS: _verb_forms("attack beat burn choke harm hunt hurt punch shoot slap")
    + " beaten shot",
    S.DAMAGE: _verb_forms("bash break crush cut hang kick rip slit smash snap"),
    S.DEATH: "die dies dead death hell rot perish suffer",
    S.CURSE: "fuck screw",
    S.OFF: "off",
    S.SCORN: "suck stink",
    S.SPEAKER: "i we je ich wir yo",
    S.ADDRESSEE: "you u ya tu toi vous dich dir tú usted",
    S.SELF: "yourself yourselves",
    S.SOMEONE: "he she they him her them somebody someone",
    S.PEOPLE: "people person guy guys man men woman women family wife husband mother father kid "
    "kids children boy girl",
    S.POSSESSIVE: "your his their",
    S.BODY: "arm arms bones brains face head jaw leg legs neck nose skull teeth throat",
    S.COPULA: "am is are be being 'm 're 's look looks sound sounds seem seems act acting remain "
    "r re es êtes bist seid eres",
    S.PAST: "was were been",
    S.GET: "get gets getting",
    S.INTENT: "will 'll shall wo would 'd going gonna want wanna about coming let love im ima imma",
    S.OUGHT: "should must ought deserve deserves need needs",
    S.WISH: "hope wish pray",
    S.TO: "to",
    S.AND: "and or then go come drop please",
    S.AT: "at in some my our",
    S.LINK: "as by for from on who whom with without",
    S.TIME: "again already forever now slowly someday soon today tomorrow tonight",
    S.ARTICLE: "a an the this that these those what how un une ein eine una",
    S.QUANTIFIER: "all both each every one of last single rest piece bunch like",
    S.ADVERB: "absolute absolutely actually also always big biggest bloody complete completely "
    "damn definitely fucking literally little personally real really so still such too total "
    "totally truly utter utterly very",
    S.NEGATION: "not n't never nobody neither nor hardly cannot dont nothing pas jamais nicht nie "
    "nunca",
    S.NO: "no kein keine",
    S.ONLY: "only just merely but",
    S.OPINION: "think thinks thought believe believes mean meant do does did ca can could",
    S.REPORT: "according alleged claimed claims quoted reported said say says saying screamed "
    "shouted testified threatened told wrote yelled accused admitted confessed denied denies "
    "feared fears warned warns dit sagte dijo",
    S.QUOTE: '" “ ” « »',
    S.CLAUSE_END: ", ; : although because however until when while mais aber pero",
    S.CONDITION: "if unless whether",
}

CLAUSE_ENDS = [S.CLAUSE_END, S.CONDITION, S.SENTENCE_END]
BOUNDARY_SYMBOLS = {*CLAUSE_ENDS, S.QUOTE}
# Symbols treated as unknown words unless a pattern matches them explicitly.
PLAIN_SYMBOLS = {S.OTHER, S.LINK, S.OFF, S.SCORN, S.GET}
# Symbols that continue the preceding phrase, as in 'a pig farmer' and 'screw off the lid'.
CONTINUATIONS = {S.OTHER, S.ARTICLE, S.POSSESSIVE}
ABUSE_SYMBOLS = {S.EPITHET, S.SLIGHT, S.LIKENESS}
COPULAS = {S.COPULA, S.PAST}
MODIFIERS = {S.ADVERB, S.NEGATION, S.NO, S.ONLY, S.QUANTIFIER, S.TIME}
PREDICATES = {
    S.EPITHET: MatchKind.CALLED,
    S.SLIGHT: MatchKind.DESCRIBED,
    S.LIKENESS: MatchKind.LIKENED,
}
MENTION_WEIGHT = 0.3
PATTERN_WEIGHT = 1.5
THREAT_WEIGHT = 4.0
INTENSIFIED = 1.5
DENIED, REPORTED = 0.01, 0.02
# A sentence can only match if it contains one of these symbols.
TRIGGER_SYMBOLS = [
    *ABUSE_SYMBOLS,
    S.CURSE,
    S.SCORN,
    S.VIOLENCE,
    S.ROUGHNESS,
    S.DAMAGE,
    S.DEATH,
]

# A transducer maps (state, symbol, upstream match) to (next state, match, weight). It starts in
# state 0 and resets to it after each sentence. Weights are multiplied.
Transducer = Callable[[Hashable, Symbol, MatchKind], tuple[Hashable, MatchKind, float]]


# Patterns that match only at the end of a phrase, which requires one symbol of lookahead.
_PENDING_MATCHES = {"likened": MatchKind.LIKENED, "hailed": MatchKind.ADDRESSED}
# (clause state, symbol) pairs that complete a pattern aimed at the reader or leave one pending.
_DIRECT_ADDRESS_ARCS = {
    ("curse", S.ADDRESSEE),
    ("curse", S.SELF),
    # The predicate comes first: 'what an idiot you are', 'how dumb are you', 'idiots like you'.
    ("exclaimed", S.ADDRESSEE),
    ("asked", S.ADDRESSEE),
    ("compared", S.ADDRESSEE),
}
_VOCATIVE_ARCS = {("curse", S.OFF), ("vocative", S.SCORN), ("vocative", S.LIKENESS)}


def _abuse_transition(
    state: str, symbol: Symbol, weight: float
) -> tuple[Hashable, MatchKind, float]:
    if state in ("copula", "phrase") and symbol == S.LIKENESS:
        return ("likened", weight > PATTERN_WEIGHT), MatchKind.NONE, 1.0
    if state in ("copula", "phrase") or (state == "adjective" and symbol == S.EPITHET):
        return (state, False), PREDICATES[symbol], weight
    if state == "vocative" or (state == "you" and symbol == S.EPITHET):
        return (state, False), MatchKind.ADDRESSED, weight
    if state in ("start", "slighted", "described"):
        state = {S.EPITHET: "exclaimed", S.SLIGHT: "described"}.get(symbol, "slighted")
    elif state != "exclaimed":
        state = (
            "named" if symbol == S.EPITHET else "you" if state == "you" else "inside"
        )
    return (state, False), MatchKind.MENTION, MENTION_WEIGHT


def _next_clause_state(state: str, symbol: Symbol) -> str:
    """Return the next clause state for a non-abusive symbol."""
    if state == "described" and symbol in (S.COPULA, S.OPINION):
        return "asked"
    if state in ("exclaimed", "named") and symbol == S.QUANTIFIER:
        return "compared"
    if symbol in COPULAS or (symbol, state) == (S.ADDRESSEE, "copula"):
        return "copula"
    if symbol in (S.CURSE, S.POSSESSIVE):
        return "curse" if symbol == S.CURSE else "your"
    if symbol == S.ARTICLE and state in ("copula", "your"):
        # 'your an idiot' is a common misspelling of "you're an idiot".
        return "phrase"
    if symbol == S.OTHER and state == "phrase":
        # Allow one unknown word before the noun, as in 'are a lazy idiot'.
        return "adjective"
    if symbol == S.ADDRESSEE:
        # A clause-initial 'you' is a direct address; elsewhere it is more often an object.
        return "vocative" if state == "start" else "you"
    if symbol in (S.ARTICLE, S.AND):
        return state if state in ("start", "copula", "phrase") else "inside"
    keep_state = symbol in MODIFIERS or (
        symbol == S.PEOPLE and state in ("vocative", "you")
    )
    return state if keep_state else "inside"


def insult(
    state: Hashable, symbol: Symbol, match: MatchKind
) -> tuple[Hashable, MatchKind, float]:
    """Match abuse after a copula, next to 'you', or as a whole clause. Other abuse is a mention."""
    clause_state, is_intensified = state or ("start", False)
    weight = PATTERN_WEIGHT * (INTENSIFIED if is_intensified else 1)
    if clause_state in _PENDING_MATCHES and symbol not in CONTINUATIONS:
        return (
            0 if symbol in BOUNDARY_SYMBOLS else ("inside", False),
            _PENDING_MATCHES[clause_state],
            weight,
        )
    if symbol in BOUNDARY_SYMBOLS:
        is_standalone = (
            clause_state in ("slighted", "described") and symbol == S.SENTENCE_END
        )
        if is_standalone or clause_state == "exclaimed":
            return 0, MatchKind.EXCLAIMED, PATTERN_WEIGHT
        return 0, match, 1.0
    if (clause_state, symbol) in _VOCATIVE_ARCS:
        return ("hailed", is_intensified), match, 1.0
    if (clause_state, symbol) in _DIRECT_ADDRESS_ARCS:
        return ("vocative", False), MatchKind.ADDRESSED, PATTERN_WEIGHT
    if symbol in ABUSE_SYMBOLS:
        return _abuse_transition(clause_state, symbol, weight)
    clause_state = _next_clause_state(clause_state, symbol)
    return (
        (
            clause_state,
            clause_state != "inside" and (is_intensified or symbol == S.ADVERB),
        ),
        match,
        1.0,
    )


# The threat automaton. Symbols not listed for a state fall back to the 'idle' transitions.
_ACTION_STATES = {S.VIOLENCE: "violent", S.ROUGHNESS: "rough", S.DAMAGE: "damage"}
_PERSON_SYMBOLS = (S.ADDRESSEE, S.SOMEONE, S.PEOPLE, S.SELF)
_ERRAND_TRANSITIONS = {
    **dict.fromkeys(
        (*PLAIN_SYMBOLS, S.TO, S.AT, S.ARTICLE, S.POSSESSIVE, S.SELF, S.PEOPLE),
        "errand",
    ),
    **dict.fromkeys((S.ADDRESSEE, S.SOMEONE), "intended"),
    S.AND: "intent",
}
_IMPERATIVE_TRANSITIONS = {
    S.VIOLENCE: "violent",
    S.ROUGHNESS: "urged",
    S.DAMAGE: "urged",
    S.AND: "order",
}
_MISHAP_TRANSITIONS = dict.fromkeys(
    (*PLAIN_SYMBOLS, S.AT, S.ARTICLE, S.POSSESSIVE, S.BODY), "mishap"
)
THREAT_TRANSITIONS = {
    "idle": {
        S.SPEAKER: "speaker",
        S.SOMEONE: "third",
        S.PEOPLE: "third",
        S.ADDRESSEE: "victim",
        S.WISH: "wish",
    },
    # Imperatives: 'kill them all', 'go die', 'go to hell', 'hang yourself'.
    0: {**_IMPERATIVE_TRANSITIONS, S.INTENT: "intent"},
    "order": {**_IMPERATIVE_TRANSITIONS, S.TO: "order", S.DEATH: "dying"},
    "urged": {S.SELF: "object", S.AT: "order"},
    # Stated intent: 'I will hurt you', 'we are killing you', 'I will find you and shoot you'.
    "speaker": {
        **dict.fromkeys((S.INTENT, S.COPULA, S.OUGHT), "intent"),
        S.VIOLENCE: "boast",
    },
    "third": {S.INTENT: "intent", S.COPULA: "intent", S.OUGHT: "doomed"},
    "boast": {S.ADDRESSEE: "found"},
    "intent": {
        **_ERRAND_TRANSITIONS,
        **_ACTION_STATES,
        S.INTENT: "intent",
        S.TO: "intent",
    },
    "errand": _ERRAND_TRANSITIONS,
    "intended": {
        **_ERRAND_TRANSITIONS,
        S.TO: "intended",
        S.DEATH: "dying",
        S.VIOLENCE: "dying",
    },
    "violent": {
        **dict.fromkeys(_PERSON_SYMBOLS, "found"),
        S.POSSESSIVE: "whose",
        S.ARTICLE: "violent",
    },
    "rough": {**dict.fromkeys(_PERSON_SYMBOLS, "object"), S.POSSESSIVE: "whose"},
    "damage": {S.POSSESSIVE: "whose", S.SOMEONE: "whose"},
    "whose": {
        S.BODY: "found",
        S.PEOPLE: "found",
        **dict.fromkeys(ABUSE_SYMBOLS, "whose"),
    },
    # 'punch you in the face' and 'beat you to death', but not 'beat you at chess'.
    "where": {
        S.ARTICLE: "where",
        S.POSSESSIVE: "where",
        S.BODY: "found",
        S.DEATH: "found",
    },
    # Wishes of harm: 'you should be shot', 'you deserve to die', 'I hope you die', 'you are dead'.
    "victim": {
        S.OUGHT: "doomed",
        S.INTENT: "fated",
        S.COPULA: "fated",
        S.PEOPLE: "victim",
    },
    "fated": {
        **dict.fromkeys((S.INTENT, S.TO), "fated"),
        **dict.fromkeys((S.COPULA, S.GET), "made"),
        S.DEATH: "dying",
    },
    "made": {S.VIOLENCE: "dying", S.DEATH: "dying"},
    "wish": {
        **dict.fromkeys(_PERSON_SYMBOLS, "doomed"),
        S.ARTICLE: "wish",
        S.POSSESSIVE: "wish",
    },
    "doomed": {
        **_MISHAP_TRANSITIONS,
        **dict.fromkeys((S.TO, S.AND, S.INTENT), "doomed"),
        **dict.fromkeys((S.COPULA, S.GET), "passive"),
        **dict.fromkeys((S.ROUGHNESS, S.DAMAGE), "urged"),
        S.DEATH: "found",
        S.VIOLENCE: "violent",
    },
    "passive": {
        **_MISHAP_TRANSITIONS,
        **dict.fromkeys((S.VIOLENCE, S.ROUGHNESS, S.DEATH), "found"),
    },
    # 'I hope you get ill and die'.
    "mishap": {**_MISHAP_TRANSITIONS, S.AND: "order"},
}


def threat(
    state: Hashable, symbol: Symbol, match: MatchKind
) -> tuple[Hashable, MatchKind, float]:
    """Match stated intent or commands to harm a person, and wishes for a person's death."""
    if state == "object":
        # A second object rules out a threat, as in 'shoot you an email'.
        is_threat = symbol not in (S.ARTICLE, S.AT, S.TO, S.POSSESSIVE, S.ADDRESSEE)
        next_state = (
            0
            if symbol in BOUNDARY_SYMBOLS
            else "where" if symbol in (S.AT, S.TO) else "errand"
        )
    elif state == "dying":
        # Exclude benign continuations: 'dead right', 'die of laughter', 'help you kill the process'.
        is_threat = symbol not in (*CONTINUATIONS, S.QUANTIFIER)
        next_state = 0 if symbol in BOUNDARY_SYMBOLS else "idle"
    elif symbol in BOUNDARY_SYMBOLS or symbol in MODIFIERS:
        return 0 if symbol in BOUNDARY_SYMBOLS else state, match, 1.0
    else:
        next_state = THREAT_TRANSITIONS[state].get(symbol) or THREAT_TRANSITIONS[
            "idle"
        ].get(symbol, "idle")
        is_threat = next_state == "found"
        next_state = "errand" if next_state == "found" else next_state
    return (
        (next_state, MatchKind.THREAT, THREAT_WEIGHT)
        if is_threat
        else (next_state, match, 1.0)
    )


# Predicate weights by subject. Proper names are treated as inanimate subjects (S.OTHER).
SUBJECT_WEIGHTS = {
    S.ADDRESSEE: {
        MatchKind.CALLED: 1.5,
        MatchKind.DESCRIBED: 1.5,
        MatchKind.LIKENED: 1.5,
    },
    S.SOMEONE: {
        MatchKind.CALLED: 1.0,
        MatchKind.DESCRIBED: 0.8,
        MatchKind.LIKENED: 0.4,
    },
    S.SPEAKER: {
        MatchKind.CALLED: 0.1,
        MatchKind.DESCRIBED: 0.1,
        MatchKind.LIKENED: 0.1,
    },
    S.OTHER: {MatchKind.CALLED: 0.7, MatchKind.DESCRIBED: 0.2, MatchKind.LIKENED: 0.2},
}


def target(
    state: Hashable, symbol: Symbol, match: MatchKind
) -> tuple[Hashable, MatchKind, float]:
    """Weight a match by its target: highest for the reader, lowest for a thing or the speaker."""
    subject, is_in_phrase, follows_possessive = state or (S.OTHER, False, False)
    weight = SUBJECT_WEIGHTS[subject].get(
        match, 1.5 if match == MatchKind.ADDRESSED else 1.0
    )
    if symbol in BOUNDARY_SYMBOLS:
        return 0, match, weight
    symbol = S.OTHER if symbol in PLAIN_SYMBOLS else symbol
    if follows_possessive and symbol == S.ARTICLE:
        subject = S.ADDRESSEE
    elif symbol in SUBJECT_WEIGHTS and not (symbol == S.OTHER and is_in_phrase):
        subject, is_in_phrase = symbol, False
    elif symbol == S.PEOPLE:
        subject = subject or S.SOMEONE
    elif symbol in (S.POSSESSIVE, S.BODY, S.OPINION, S.REPORT):
        subject = S.OTHER
    elif symbol in COPULAS and is_in_phrase:
        # The noun phrase is a new subject, as in 'I think the plan is stupid'.
        subject, is_in_phrase = S.OTHER, False
    is_in_phrase = bool(subject) and (symbol == S.ARTICLE or is_in_phrase)
    return (subject, is_in_phrase, symbol == S.POSSESSIVE), match, weight


def negation(
    scope: Hashable, symbol: Symbol, match: MatchKind
) -> tuple[Hashable, MatchKind, float]:
    """Down-weight matches within the scope of a negation, except for direct address.

    The scope extends across function words and opinion verbs. 'no' negates only the words
    immediately after it, and 'not only' and 'nothing but' are not treated as negations.
    """
    weight = (
        DENIED if scope and match not in (MatchKind.NONE, MatchKind.ADDRESSED) else 1.0
    )
    if symbol == S.NEGATION or (scope == "no" and symbol == S.QUANTIFIER):
        scope = "not"
    elif symbol == S.NO:
        scope = "no"
    elif scope == "no":
        scope = scope if symbol in ABUSE_SYMBOLS or symbol == S.ADVERB else 0
    elif scope and (symbol == S.ARTICLE or (scope, symbol) == ("phrase", S.OTHER)):
        scope = "phrase" if symbol == S.ARTICLE else "not"
    elif symbol in BOUNDARY_SYMBOLS or symbol in (
        *PLAIN_SYMBOLS - {S.GET},
        S.ONLY,
        S.AND,
    ):
        scope = 0
    return scope, match, weight


def reported_speech(
    state: Hashable, symbol: Symbol, match: MatchKind
) -> tuple[Hashable, MatchKind, float]:
    """Down-weight matches in quotes or after a reporting verb, unless attributed to the speaker.

    Predicates in a conditional are also down-weighted, until a second 'you' starts a new clause.
    """
    is_hypothetical = state in ("if", "if you") and match in PREDICATES.values()
    weight = (
        REPORTED
        if is_hypothetical or (match and state in ("reported", "quoted"))
        else 1.0
    )
    if symbol == S.SENTENCE_END:
        state = 0
    elif symbol == S.QUOTE:
        state = {"quoted": 0, "own words": "own quote", "own quote": 0}.get(
            state, "quoted"
        )
    elif state in ("quoted", "own quote"):
        pass
    elif symbol in CLAUSE_ENDS:
        state = "if" if symbol == S.CONDITION else 0
    elif state in ("if", "if you") and symbol in (S.ADDRESSEE, S.SPEAKER):
        state = "speaker" if symbol == S.SPEAKER else "if you" if state == "if" else 0
    elif symbol == S.REPORT and state != "own words":
        state = "own words" if state == "speaker" else "reported"
    elif state in (0, "speaker"):
        keep_state = state == "speaker" and symbol in (
            *MODIFIERS,
            *COPULAS,
            S.INTENT,
            S.OPINION,
            S.TO,
        )
        state = "speaker" if keep_state or symbol == S.SPEAKER else 0
    return state, match, weight


TRANSDUCERS = (insult, threat, target, negation, reported_speech)


@cache
def compose(*transducers: Transducer) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Compose transducers in sequence into transition tables indexed by state and symbol.

    Returns each arc's next state, match kind and weight (0 if there is no match). Each composed
    state represents a tuple of component states; only reachable states are built.
    """
    cached_transducers = [cache(transducer) for transducer in transducers]
    states = [(0,) * len(cached_transducers)]
    state_ids = {states[0]: 0}
    transitions = []
    matches = []
    weights = []
    for component_states in states:
        transitions.append([])
        for symbol in Symbol:
            next_state = ()
            match = MatchKind.NONE
            weight = 1.0
            for step, component_state in zip(cached_transducers, component_states):
                component_state, output_match, factor = step(
                    component_state, symbol, match
                )
                # A transducer that emits a different match also replaces the weight.
                weight = weight * factor if output_match == match else factor
                next_state = (*next_state, component_state)
                match = output_match
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions[-1].append(state_ids[next_state])
            matches.append(match)
            weights.append(weight if match else 0.0)
    shape = len(states), len(Symbol)
    return (
        transitions,
        np.reshape(matches, shape).astype(np.int8),
        np.reshape(weights, shape),
    )
